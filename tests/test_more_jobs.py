"""Jobs without reference SQL of their own: checked against exact counts, SQL without load_ts, or made-up inputs."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from helpers import duck_rows, same_rows
from panelyard.plans import marts, reports, staging
from panelyard.plans.staging import SOURCE_PRIORITY_SQL
from panelyard.plans.store import SnapshotStore
from panelyard.schemas import INDICATOR_CATALOG
from panelyard.session import fresh_dir
from panelyard.sources.fetch import Endpoints, fetch_catalog, recorded_transport
from payload_fixtures import payloads_df, stock_countries

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_profile_within_five_percent(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = {r.IndicatorCode: r for r in reports.approx_coverage_profile(spark, base).collect()}
    _, exact = duck_rows(base, """
        SELECT IndicatorCode, count(*), count(DISTINCT SpatialDim),
               count(DISTINCT (SpatialDim, TimeDim, Dim1, Dim2)) FROM gho_facts GROUP BY IndicatorCode""")
    assert len(got) == len(exact)
    for code, rows, countries, keys in exact:
        r = got[code]
        assert r.rows == rows
        assert abs(r.countries - countries) <= max(1, 0.05 * countries)
        assert abs(r.keys - keys) <= max(1, 0.05 * keys)


LONG_MART_UPSERT_SQL = f"""
WITH chosen AS (SELECT * FROM ({SOURCE_PRIORITY_SQL}) p WHERE year >= 1990)
SELECT country, year, indicator, value, source FROM mart_rows m
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.country = m.country AND c.year = m.year AND c.indicator = m.indicator)
UNION ALL SELECT country, year, indicator, value, source FROM chosen
"""


@pytest.mark.parametrize("scale", SCALES)
def test_long_mart_upsert(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    df = marts.long_mart_upsert(spark, base)
    _, expected = duck_rows(base, LONG_MART_UPSERT_SQL)
    ok, why = same_rows([tuple(r) for r in df.drop("load_ts").collect()], expected)
    assert ok, why
    stored = {(r.country, r.year, r.indicator): r.load_ts for r in spark.read.parquet(f"{base}/mart_rows.parquet").collect()}
    chosen = {(r.country, r.year, r.indicator) for r in staging.source_priority(spark, base).where("year >= 1990").collect()}
    for r in df.collect():
        k = (r.country, r.year, r.indicator)
        if k not in chosen:
            assert r.load_ts == stored[k]


@pytest.mark.parametrize("scale", SCALES)
def test_staging_upsert(spark, data_root, scale):
    from panelyard.plans.cleaning import NORMALIZE_SDMX_ROWS_SQL

    base = f"{data_root}/{scale}"
    sql = f"""
        WITH b AS ({NORMALIZE_SDMX_ROWS_SQL}), s AS (SELECT * FROM staged_obs WHERE source = 'sdmx')
        SELECT country, year, indicator, value FROM s
        WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.country = s.country AND b.year = s.year AND b.indicator = s.indicator)
        UNION ALL SELECT country, year, indicator, value FROM b"""
    df = staging.staging_upsert(spark, base)
    _, expected = duck_rows(base, sql)
    ok, why = same_rows([tuple(r) for r in df.drop("load_ts").collect()], expected)
    assert ok, why
    assert df.where(F.col("load_ts").isNull()).count() == 0


def test_fetch_pages_and_fallbacks(spark):
    # made-up catalog and recorded responses of an invented host
    catalog = spark.createDataFrame([
        (1, "who", "gho", "W1", "w_ind", None, None, None, None),
        (2, "worldbank", "wdi", "B1", "b_ind", None, None, 1990, None),
        (3, "sdmx", "sha", "U", "s_ind", "U", ["C0", "C1", "C2"], 2015, None),
    ], INDICATOR_CATALOG)
    ep = Endpoints(who="http://t.test/who/{code}",
                   worldbank="http://t.test/wb/{code}?from={first_year}&to={last_year}&per_page={per_page}&page={page}",
                   sha="http://t.test/sha/{unit}/{category}?from={first_year}",
                   body_weight="http://t.test/bw", ptr="http://t.test/ptr", last_year=2020, all_countries=True)
    cube = lambda v: {"data": {"dataSets": [{"observations": {"0:0": [v]}}], "structures": [{"dimensions": {"observation": [
        {"id": "REF_AREA", "values": [{"id": "ESP"}]}, {"id": "TIME_PERIOD", "values": [{"id": "2020"}]}]}}]}}
    recorded = [
        ("http://t.test/who/W1", {"value": []}),
        ("http://t.test/wb/B1?from=1990&to=2020&per_page=1000&page=1", [{"pages": 3}, [{"countryiso3code": "ESP"}]]),
        ("http://t.test/wb/B1?from=1990&to=2020&per_page=1000&page=2", [{"pages": 3}, [{"countryiso3code": "ESP"}]]),
        ("http://t.test/wb/B1?from=1990&to=2020&per_page=1000&page=3", [{"pages": 3}, []]),
        ("http://t.test/sha/U/C0?from=2015", cube(None)),
        ("http://t.test/sha/U/C1?from=2015", cube(5.0)),
        ("http://t.test/sha/U/C2?from=2015", cube(6.0)),
    ]
    rec = payloads_df(spark, [("x", "x", None, 0, 1, body) for _, body in recorded])
    rec = rec.withColumn("request_url", F.element_at(F.array(*[F.lit(u) for u, _ in recorded]), F.col("payload_id").cast("int")))
    store = SnapshotStore(spark, fresh_dir(spark, "test_fetch"))
    out = fetch_catalog(spark, catalog, stock_countries(spark), recorded_transport(rec), store, 9, ep)
    got = {(r.source, r.candidate_rank, r.page, r.status) for r in out.collect()}
    assert ("worldbank", 0, 3, 200) in got and ("worldbank", 0, 2, 200) in got
    assert ("sdmx", 1, 1, 200) in got and not any(s == "sdmx" and k == 2 for s, k, _, _ in got)
    assert out.select("payload_id").distinct().count() == out.count()
    assert json.loads(out.where("source = 'who'").first().body) == {"value": []}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_staging_history_winners_match_ingest(spark, data_root, scale):
    from panelyard.plans import ingest
    from panelyard.plans.inputs import Warehouse

    base = f"{data_root}/{scale}"
    wh = Warehouse(spark, base)
    hist = ingest.staging_history(spark, base)
    assert hist.groupBy("source", "country", "year", "indicator").agg(F.sum(F.col("wins").cast("int")).alias("w")) \
        .where("w <> 1").count() == 0
    winners = [(r.source, r.country, r.year, r.indicator, r.value) for r in hist.where("wins").collect()]
    expected = []
    for s in ("who", "worldbank", "sdmx"):
        obs = ingest.OBSERVATIONS[s](wh.payloads, wh.countries)
        expected += [(s, r.country, r.year, r.indicator, r.value) for r in ingest.batch_result(obs, wh.payloads, s).collect()]
    ok, why = same_rows(winners, expected)
    assert ok, why

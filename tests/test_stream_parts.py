"""A late page changes its own request and nothing else that the stream keeps."""

from __future__ import annotations

from payload_fixtures import GOLDEN, payloads_df, stock_countries
from test_parts import files

from panelyard.plans import ingest
from panelyard.schemas import STAGED_OBS
from panelyard.session import fresh_dir
from panelyard.streaming.payload_ingest import PayloadIngest


def test_a_late_page_updates_its_own_request(spark, monkeypatch):
    countries = stock_countries(spark)
    first = payloads_df(spark, GOLDEN[:2] + GOLDEN[3:])
    # The made-up first page of one series arrives last.
    late = payloads_df(spark, GOLDEN[2:3], start_id=100)
    job = PayloadIngest(spark, fresh_dir(spark, "test-late-page"), countries, spark.createDataFrame([], STAGED_OBS))
    job.process(first, 0)
    tables = ("staging_who", "staging_worldbank", "staging_sdmx")
    before = {t: files(job.store, t) for t in tables}

    seen = []
    decode = ingest.OBSERVATIONS["worldbank"]
    monkeypatch.setitem(ingest.OBSERVATIONS, "worldbank", lambda p, *a: seen.append(p) or decode(p, *a))
    job.process(late, 1)
    assert {(r.source, r.indicator) for r in seen[0].collect()} == {("worldbank", "health_expenditure_pct_gdp")}
    after = {t: files(job.store, t) for t in tables}
    group = job.store.read("staging_worldbank").where("indicator = 'health_expenditure_pct_gdp'").inputFiles()
    for t in tables:
        changed = {g for g in after[t] if after[t][g] != before[t].get(g)}
        assert all(any(f"_part={g}/" in p for p in group) for g in changed)
    assert len({g for g in after["staging_worldbank"] if after["staging_worldbank"][g] != before["staging_worldbank"].get(g)}) == 1
    got = {(r.country, r.year, r.value) for r in job.staging().where("source = 'worldbank' and indicator != 'gini_index'").collect()}
    assert got == {("SPAIN", 2020, 10.0), ("SPAIN", 2010, 9.0)}

"""Single operators on small rows built here, including odd rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelyard.functions.numbers import lenient_number, lenient_year
from panelyard.functions.text import country_key, indicator_key
from panelyard.operators.normalize import normalize_sdmx, normalize_who, normalize_worldbank
from panelyard.operators.priority import pick_by_priority
from panelyard.operators.upsert import keyed_upsert, latest_batch_mean, with_load_ts
from panelyard.operators.profile import repeatable_sample
from panelyard.plans import marts
from panelyard.schemas import LONG_MART, STAGED_OBS, STAGING

T1, T2 = datetime(2024, 1, 1), datetime(2025, 1, 1)


def _one(spark, exprs, value):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(*[e(F.col("s")) for e in exprs]).first()


@pytest.mark.parametrize("text,expected", [
    (" 12 ", 12.0), ("1e3", 1000.0), ("inf", float("inf")), ("-Infinity", float("-inf")),
    ("12.5 [10-15]", None), ("NaN", None), ("1d", None), ("1,5", None), ("", None), (None, None),
])
def test_lenient_number(spark, text, expected):
    assert _one(spark, [lenient_number], text)[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("2020", 2020), ("2020.0", 2020), ("2020-Q1", None), ("2020.5", None), ("2019-2020", None), (" 1999 ", 1999),
])
def test_lenient_year(spark, text, expected):
    assert _one(spark, [lenient_year], text)[0] == expected


def test_text_keys(spark):
    row = spark.createDataFrame([("\t Türkiye\n", " Ab ")], "c string, i string").select(
        country_key(F.col("c")), indicator_key(F.col("i"))).first()
    assert tuple(row) == ("TÜRKIYE", "Ab")


def test_who_default_indicator_and_missing_value(spark):
    df = spark.createDataFrame([("ESP", "2020", 1.0), ("ESP", "2020", 3.0)], "SpatialDim string, TimeDim string, NumericValue double")
    assert [tuple(r) for r in normalize_who(df).collect()] == [("ESP", 2020, "unknown", 2.0)]
    no_value = spark.createDataFrame([("ESP", "2020")], "SpatialDim string, TimeDim string")
    assert normalize_who(no_value).count() == 0
    with pytest.raises(ValueError, match="year"):
        normalize_who(spark.createDataFrame([("ESP",)], "SpatialDim string"))


def test_worldbank_needs_all_columns(spark):
    df = spark.createDataFrame([("ESP", "2020", "x")], "countryiso3code string, date string, indicator_value string")
    out = normalize_worldbank(df)
    assert out.count() == 0 and out.columns == ["country", "year", "indicator", "value"]


def test_sdmx_keeps_all_null_key(spark):
    # made-up rows: one key with only null or unparsable values, one with a repeat
    df = spark.createDataFrame([("esp ", "2020", "x", None), ("ESP", "2020.0", "x", "NaN"), ("FRA", "2020", " y ", "2"),
                                ("FRA", "2020", "y", "4"), ("DEU", "2019-Q3", "y", "1")],
                               "LOCATION string, TIME_PERIOD string, INDICATOR string, OBS_VALUE string")
    got = sorted(tuple(r) for r in normalize_sdmx(df).collect())
    assert got == [("ESP", 2020, "x", None), ("FRA", 2020, "y", 3.0)]
    with pytest.raises(ValueError, match="OBS_VALUE"):
        normalize_sdmx(df.drop("OBS_VALUE"))


def test_priority_ignores_value(spark):
    df = spark.createDataFrame([("A", 2020, "i", None, "sdmx"), ("A", 2020, "i", 5.0, "worldbank"),
                                ("B", 2020, "i", 1.0, "zeta"), ("B", 2020, "i", 2.0, "alpha"),
                                ("C", 2020, "i", 3.0, "who"), ("C", 2020, "i", 4.0, "alpha")],
                               "country string, year int, indicator string, value double, source string")
    got = {(r.country, r.value, r.source) for r in pick_by_priority(df).collect()}
    assert got == {("A", None, "sdmx"), ("B", 2.0, "alpha"), ("C", 3.0, "who")}


def test_staging_upsert_rules(spark):
    stored = spark.createDataFrame([("a", 2020, "i", 1.0, T1), ("b", 2020, "i", 2.0, T1)], STAGING)
    batch = spark.createDataFrame([("b", 2020, "i", 3.0, 1), ("b", 2020, "i", 5.0, 1), ("c", 2020, "i", None, 1)],
                                  "country string, year int, indicator string, value double, run_id long")
    latest = latest_batch_mean(batch.withColumn("t", F.lit(T1)), order=["t", "run_id"])
    merged = keyed_upsert(stored, with_load_ts(latest, T2).select(*STAGING.fieldNames()))
    got = {(r.country, r.value, r.load_ts) for r in merged.collect()}
    assert got == {("a", 1.0, T1), ("b", 4.0, T2), ("c", None, T2)}
    null_batch = spark.createDataFrame([("a", 2020, "i", None, T2)], STAGING)
    assert [r.value for r in keyed_upsert(stored.where("country = 'a'"), null_batch).collect()] == [None]


def test_later_batch_wins_even_when_null(spark):
    obs = spark.createDataFrame([("a", 2020, "i", 1.0, 1, T1), ("a", 2020, "i", None, 2, T2), ("b", 2020, "i", 7.0, 2, T2),
                                 ("b", 2020, "i", 9.0, 1, T2)],
                                "country string, year int, indicator string, value double, run_id long, t timestamp")
    got = {(r.country, r.value) for r in latest_batch_mean(obs, order=["t", "run_id"]).collect()}
    assert got == {("a", None), ("b", 7.0)}


def test_long_mart_keeps_rows_below_raised_floor(spark):
    stored = spark.createDataFrame([("SPAIN", 2010, "h", 9.0, "worldbank", T1)], LONG_MART)
    staged = spark.createDataFrame([("SPAIN", 2010, "h", 8.0, T2, "who"), ("SPAIN", 2020, "h", 1.0, T2, "who")], STAGED_OBS)
    out = marts.merge_long_mart(stored, staged, year_min=2015, load_ts=T2)
    got = {(r.year, r.value, r.source) for r in out.collect()}
    assert got == {(2010, 9.0, "worldbank"), (2020, 1.0, "who")}


def test_dimension_join_drops_unmatched(spark):
    long = spark.createDataFrame([("ESP", 2020, "m", 1.0, "who", T1), ("Spain", 2020, "m", 1.0, "who", T1),
                                  ("SPAIN", 2020, "x", 2.0, "who", T1)], LONG_MART)
    dim = spark.createDataFrame([("ESP", "SPAIN")], "iso3 string, country_name string")
    rows = marts.wide_mart(long, dim, ["m"]).collect()
    assert [tuple(r) for r in rows] == [("ESP", "SPAIN", 2020, None)]


def test_dimension_upsert(spark):
    stored = spark.createDataFrame([("ESP", "OLD NAME"), ("XXX", "GONE")], "iso3 string, country_name string")
    countries = spark.createDataFrame([("ESP", "Spain", "ES")], "iso3 string, country_name string, iso2 string")
    got = {tuple(r) for r in marts.upsert_dimension(stored, countries).collect()}
    assert got == {("ESP", "SPAIN"), ("XXX", "GONE")}
    empty = countries.limit(0)
    assert {tuple(r) for r in marts.upsert_dimension(stored, empty).collect()} == {("ESP", "OLD NAME"), ("XXX", "GONE")}


def test_repeatable_sample(spark):
    # made-up rows with a repeated row that holds a third of the table
    rows = [("c%d" % i, 2000 + i % 20, "i", float(i), "who", T1) for i in range(60)] + [("hot", 2000, "i", 0.0, "who", T1)] * 30
    df = spark.createDataFrame(rows, LONG_MART)
    a = repeatable_sample(df, 10, 7).collect()
    assert len(a) == 10 and len(set(a)) == 10
    assert a == repeatable_sample(df, 10, 7).collect()
    assert len(repeatable_sample(df.limit(3), 10, 7).collect()) == 3


def test_breaks_constraints_agrees_with_violations(spark):
    from panelyard.operators.constraints import breaks_constraints, check_table, has_violations

    # made-up rows: a clean table, a repeated key, a null key part and a bad code length
    good = spark.createDataFrame([("AAA", 1), ("BBB", 2)], "iso3 string, v int")
    cases = [good, good.unionByName(good.limit(1)), spark.createDataFrame([(None, 1)], "iso3 string, v int"),
             spark.createDataFrame([("AB", 1)], "iso3 string, v int")]
    for df in cases:
        assert breaks_constraints(df, ["iso3"], lengths={"iso3": 3}) == has_violations(
            check_table(df, "t", ["iso3"], lengths={"iso3": 3}))
    assert not breaks_constraints(good, ["iso3"], lengths={"iso3": 3})


def test_cluster_settings_scale_with_input():
    from panelyard.session import cluster_settings

    big = cluster_settings(100 * 2 ** 40, executor_cores=8, executors=1000)
    small = cluster_settings(2 ** 30, executor_cores=8, executors=1)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"

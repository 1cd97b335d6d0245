"""End to end over a dozen stored responses: staging, long mart and wide mart."""

from __future__ import annotations

from datetime import datetime

import pytest
from payload_fixtures import GOLDEN, payloads_df, stock_countries
from pyspark.sql import functions as F

from panelyard.catalogs import STOCK_WIDE_MEASURES
from panelyard.plans import ingest, marts

LOAD_TS = datetime(2025, 6, 1)

EXPECTED_LONG = {
    ("FRANCE", 2020, "ptr_aw67", 70.0, "sdmx"),
    ("FRANCE", 2020, "ptr_other", 55.0, "sdmx"),
    ("FRANCE", 2020, "ptr_total", 65.0, "sdmx"),
    ("GERMANY", 2020, "gini_index", 31.5, "worldbank"),
    ("SPAIN", 2010, "health_expenditure_pct_gdp", 9.0, "worldbank"),
    ("SPAIN", 2019, "health_expenditure_pct_gdp", 9.25, "sdmx"),
    ("SPAIN", 2020, "health_expenditure_pct_gdp", 10.75, "sdmx"),
    ("SPAIN", 2020, "obesity_adults", 22.25, "who"),
    ("SPAIN", 2020, "obesity_or_overweight_population_est", 55.0, "sdmx"),
    ("SPAIN", 2020, "obesity_or_overweight_population_measured", 60.0, "sdmx"),
    ("SPAIN", 2020, "obesity_or_overweight_population_self_reported", 50.0, "sdmx"),
    ("SPAIN", 2020, "obesity_or_overweight_population_unknown", 1.0, "sdmx"),
    ("SPAIN", 2020, "overweight_adults", 55.5, "who"),
    ("SPAIN", 2020, "pharma_expenditure_pct_total", 15.0, "sdmx"),
    ("TÜRKIYE", 2020, "obesity_adults", 32.0, "who"),
}

# iso3, name, year, health_expenditure_pct_gdp, pharma_expenditure_pct_total, obesity_adults, overweight_adults
EXPECTED_WIDE = {
    ("DEU", "GERMANY", 2020, None, None, None, None),
    ("ESP", "SPAIN", 2010, 9.0, None, None, None),
    ("ESP", "SPAIN", 2019, 9.25, None, None, None),
    ("ESP", "SPAIN", 2020, 10.75, 15.0, 22.25, 55.5),
    ("FRA", "FRANCE", 2020, None, None, None, None),
    ("TUR", "TÜRKIYE", 2020, None, None, 32.0, None),
}


@pytest.fixture(scope="module")
def built(spark):
    return _marts(spark)


def _marts(spark):
    payloads = payloads_df(spark, GOLDEN)
    countries = stock_countries(spark)
    staged = None
    for source in ("who", "worldbank", "sdmx"):
        part = ingest.ingest_source(source, payloads, countries, None, 1990, LOAD_TS).withColumn("source", F.lit(source))
        staged = part if staged is None else staged.unionByName(part)
    long = marts.merge_long_mart(None, staged, 1990, LOAD_TS)
    wide = marts.wide_mart(long, marts.dimension_rows(countries), STOCK_WIDE_MEASURES)
    return staged, long, wide


def test_long_mart(built):
    _, long, _ = built
    got = {(r.country, r.year, r.indicator, r.value, r.source) for r in long.collect()}
    assert got == EXPECTED_LONG
    assert {r.load_ts for r in long.collect()} == {LOAD_TS}


def test_wide_mart(built):
    _, _, wide = built
    shown = ["health_expenditure_pct_gdp", "pharma_expenditure_pct_total", "obesity_adults", "overweight_adults"]
    rows = wide.collect()
    assert [(r.iso3, r.year) for r in rows] == sorted((r.iso3, r.year) for r in rows)
    assert {(r.iso3, r.country_name, r.year, *[r[c] for c in shown]) for r in rows} == EXPECTED_WIDE
    others = [c for c in STOCK_WIDE_MEASURES if c not in shown]
    assert all(r[c] is None for r in rows for c in others)
    assert wide.columns == ["iso3", "country_name", "year", *STOCK_WIDE_MEASURES]


def test_pivot_equals_conditional_max(spark, built):
    _, long, wide = built
    countries = stock_countries(spark)
    pivot = marts.wide_mart_pivot(long, marts.dimension_rows(countries), STOCK_WIDE_MEASURES)
    assert pivot.collect() == wide.collect()


def test_staging_counts(built):
    staged, _, _ = built
    by_source = {r.source: r["count"] for r in staged.groupBy("source").count().collect()}
    assert by_source == {"who": 3, "worldbank": 3, "sdmx": 10}

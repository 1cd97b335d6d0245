"""The history of the long mart and the fates of landed rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from panelyard.plans import provenance, rebuild
from panelyard.plans.provenance import LANDED, row_fates, value_periods
from panelyard.sources.tables import read_table

DAY = [None, *(datetime(2020, 1, d) for d in range(1, 9))]


def test_periods_follow_batches_and_better_sources(spark):
    rows = [("A", 2000, "i", "who", DAY[1], "r1", 1.0), ("A", 2000, "i", "who", DAY[2], "r2", 1.0 + 1e-12), ("A", 2000, "i", "sdmx", DAY[3], "r3", None),
            ("A", 2000, "i", "who", DAY[4], "r4", 5.0), ("A", 2000, "i", "sdmx", DAY[5], "r5", 2.0), ("A", 2000, "i", "sdmx", DAY[5], "r6", 3.0),
            ("B", 2000, "i", "worldbank", DAY[2], "r1", 7.0)]
    batches = spark.createDataFrame(rows, "country string, year int, indicator string, source string, started timestamp, run_id string, value double")
    got = sorted((r.country, r.valid_from, r.valid_to, r.value, r.source) for r in value_periods(batches).collect())
    assert got == [("A", DAY[1], DAY[3], 1.0, "who"), ("A", DAY[3], DAY[5], None, "sdmx"), ("A", DAY[5], None, 3.0, "sdmx"),
                   ("B", DAY[2], None, 7.0, "worldbank")]
    assert value_periods(batches.limit(0)).count() == 0


def test_each_row_has_the_first_fate_that_applies(spark):
    def row(source, series, fate, country, day, run):
        return source, series, fate, country, 2000, "i", DAY[day], run

    rows = [row("who", "W", None, "A", 1, "r1")] * 3 + [row("who", "W", None, "A", 2, "r2"), row("who", "W", None, "B", 1, "r1"),
            row("sdmx", "S", None, "A", 1, "r1"), row("who", None, "unknown_series", "A", 9 - 1, "r9")]
    got = {tuple(r) for r in row_fates(spark.createDataFrame(
        rows, "source string, series string, fate string, country string, year int, indicator string, started timestamp, run_id string")).collect()}
    assert got == {("who", "W", "superseded", 3), ("who", "W", "outranked", 1), ("who", "W", "used", 1), ("sdmx", "S", "used", 1),
                   ("who", None, "unknown_series", 1)}


def test_laws_over_stored_tables(spark, data_root):
    base = f"{data_root}/odd"
    fates = {r.source: r.n for r in provenance.landed_row_fates(spark, base).groupBy("source").agg(F.sum("rows").alias("n")).collect()}
    assert fates == {s: read_table(spark, base, table).count() for s, (table, _, _) in LANDED.items()}
    current = provenance.mart_history(spark, base).where("valid_to is null")
    mart = rebuild.rebuilt_long_mart(spark, base)
    assert current.count() == mart.count() and rebuild.mart_changes(current, mart).count() == 0

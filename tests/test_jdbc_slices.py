"""Parallel JDBC reads in slices of equal weight, from a database in this process's memory."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from panelyard.plans.publish import embedded_url
from panelyard.sources import jdbc


def test_slices_follow_the_rows_of_skewed_years(spark):
    rows = [(year, i) for year in range(1900, 2024) for i in range(1 if year < 2000 else 20)] + [(None, 1), (None, 2)]
    url = embedded_url("slices")
    jdbc.write_table(spark.createDataFrame(rows, "year int, i int"), url, "facts", driver=jdbc.DERBY_DRIVER)
    back = jdbc.read_table(spark, url, "facts", driver=jdbc.DERBY_DRIVER, partition_column="year", num_partitions=6)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
    sizes = [r["count"] for r in back.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 6 and max(sizes) <= 2 * len(rows) / 6


def test_slices_of_one_value_or_none(spark):
    url = embedded_url("slices")
    for name, rows in (("one_year", [(2000, 1)] * 3), ("no_rows", []), ("no_years", [(None, 1)])):
        jdbc.write_table(spark.createDataFrame(rows, "year int, i int"), url, name, driver=jdbc.DERBY_DRIVER)
        back = jdbc.read_table(spark, url, name, driver=jdbc.DERBY_DRIVER, partition_column="year")
        assert [tuple(r) for r in back.collect()] == rows

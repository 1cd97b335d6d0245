"""Wide mart: one row per country and year, one column per listed measure.

Two equivalent builds: conditional maxima (one aggregation, one shuffle)
and Spark's ``pivot`` over a fixed value list. Indicators are not filtered
before pivoting, so a country-year holding only unlisted indicators keeps an
all-null row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyard.operators.joins import bounded_broadcast

WIDE_KEY = ("iso3", "country_name", "year")


def join_dimension(long: DataFrame, dimension: DataFrame) -> DataFrame:
    """Inner join on ``country = country_name`` exactly; unmatched rows vanish."""
    dim = dimension.select(F.col("iso3"), F.col("country_name").alias("_dim_name"))
    j = long.join(bounded_broadcast(dim), F.col("country") == F.col("_dim_name"), "inner")
    return j.select("iso3", F.col("_dim_name").alias("country_name"), F.col("year").cast("int").alias("year"),
                    "indicator", F.col("value").cast("double").alias("value"))


def wide_by_conditional_max(joined: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``max(value) FILTER (indicator = m)`` for each measure, grouped by the wide key."""
    aggs = [F.max(F.when(F.col("indicator") == F.lit(m), F.col("value"))).alias(m) for m in measures]
    if not aggs:
        return joined.select(*WIDE_KEY).distinct()
    return joined.groupBy(*WIDE_KEY).agg(*aggs)


def wide_by_pivot(joined: DataFrame, measures: Sequence[str]) -> DataFrame:
    """The same table through ``groupBy().pivot(indicator, values).agg(max)``."""
    out = joined.groupBy(*WIDE_KEY).pivot("indicator", list(measures)).agg(F.max("value"))
    return out.select(*WIDE_KEY, *[F.col(m) for m in measures])


def completeness(wide: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``iso3, year, filled``: how many measures are non-null (0..len(measures))."""
    filled = sum((F.col(m).isNotNull().cast("int") for m in measures), F.lit(0))
    return wide.select("iso3", "year", filled.cast("int").alias("filled"))

"""Lookups against the country list and dimension.

Dimension-side tables (country lists, catalogs, per-request summaries) are
broadcast only after their size is proven below a bound; above it the join
is left to Spark's sort-merge strategy and AQE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast without a second look (rows).
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it costs little even on
    a large input.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dimension_from_countries(countries: DataFrame) -> DataFrame:
    """Country dimension rows ``(iso3, upper(country_name))``."""
    return countries.select("iso3", F.upper(F.col("country_name")).alias("country_name"))


def allow_list(df: DataFrame, code_col: str, countries: DataFrame, *, name_col: str | None = "country_name") -> DataFrame:
    """Keep rows whose ``code_col`` equals a listed iso3 exactly; attach the name.

    An inner join does the allow-list and the code-to-name lookup together.
    """
    dim = countries.select(F.col("iso3").alias("_iso3"), F.col("country_name").alias("_name")).dropDuplicates(["_iso3"])
    out = df.join(bounded_broadcast(dim), F.col(code_col) == F.col("_iso3"), "inner")
    if name_col:
        out = out.withColumnRenamed("_name", name_col)
    else:
        out = out.drop("_name")
    return out.drop("_iso3")


def name_lookup(codes: DataFrame, code_col: str, countries: DataFrame) -> DataFrame:
    """``code, country, mapped``: the listed name, else the code itself."""
    dim = countries.select(F.col("iso3").alias("_iso3"), F.col("country_name").alias("_name")).dropDuplicates(["_iso3"])
    j = codes.join(bounded_broadcast(dim), F.col(code_col) == F.col("_iso3"), "left")
    return j.select(
        F.col(code_col).alias("code"),
        F.coalesce(F.col("_name"), F.col(code_col)).alias("country"),
        F.col("_iso3").isNotNull().alias("mapped"),
    )

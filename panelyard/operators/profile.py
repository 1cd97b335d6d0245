"""Counts, coverage profiles, distinct values and repeatable previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyard.catalogs import KEY


def table_counts(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """``table_name, rows`` per table (null when missing) plus a ``total`` row.

    Each count is a metadata-light aggregate; the results are a handful of
    numbers, one per table.
    """
    rows = []
    for name, df in tables.items():
        rows.append((name, None if df is None else int(df.count())))
    total = sum(r[1] or 0 for r in rows)
    rows.append(("total", total))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def coverage_profile(df: DataFrame, by: Sequence[str] = ("source", "indicator")) -> DataFrame:
    """Rows, exact distinct countries and years, first and last year per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("country").alias("countries"),
        F.countDistinct("year").alias("years"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    )


def approx_coverage(df: DataFrame, by: str, country: str, key_cols: Sequence[str], rsd: float = 0.02) -> DataFrame:
    """Exact rows, HyperLogLog++ estimates of distinct countries and keys per group.

    ``rsd = 0.02`` keeps the estimate within 5% of the exact count at 95%
    confidence; the sketches merge map-side, so a hot group costs no more
    than any other.
    """
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.col(country), rsd).alias("countries"),
        F.approx_count_distinct(F.struct(*[F.col(c) for c in key_cols]), rsd).alias("keys"),
    )


def distinct_values(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``kind, value``: distinct non-null values of each column, tagged by kind."""
    parts = [
        df.select(F.lit(kind).alias("kind"), F.col(col).cast("string").alias("value")).where(F.col("value").isNotNull())
        for kind, col in columns.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def repeatable_sample(df: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """Up to ``n`` distinct rows, the same for the same seed and table.

    Rows are ranked by a seeded 64-bit hash of all columns. To avoid
    de-duplicating the whole table, only rows whose hash falls below a
    threshold are de-duplicated and ranked; the threshold starts where about
    64 rows are expected and widens until ``n`` rows (or all rows) qualify.
    Copies of a row share its hash, so they collapse map-side.
    """
    cols = df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    unit = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))
    total = df.count()
    if total == 0:
        return df
    frac = min(1.0, 64.0 / total)
    while True:
        cand = (
            df.withColumn("_h", h).withColumn("_u", unit).where(F.col("_u") < F.lit(frac))
            .dropDuplicates(cols).orderBy("_u", "_h", *cols).limit(n)
        )
        picked = cand.drop("_h", "_u")
        if frac >= 1.0 or picked.count() >= n:
            return picked
        frac = min(1.0, frac * 8)


def strata_spread(rows: DataFrame, strata: Sequence[str] = ("Dim1", "Dim2"), key: Sequence[str] = KEY) -> DataFrame:
    """Per key: distinct non-null strata pairs, rows, min, max and mean value."""
    return rows.groupBy(*key).agg(
        F.countDistinct(*[F.col(c) for c in strata]).alias("strata"),
        F.count(F.lit(1)).alias("rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )

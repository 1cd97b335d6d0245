"""JDBC scans and writes.

Reads split into parallel slices of about equal row counts by a whole-number
column of few distinct values, such as a year, and fetch in batches of
``fetchsize`` rows; writes go in batches of ``batchsize`` rows. The URL and
driver are parameters: a server database in production, an embedded one
(Derby in memory) in tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DERBY_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"
FETCH_SIZE = 20_000
BATCH_SIZE = 10_000


def write_table(df: DataFrame, url: str, table: str, *, driver: str | None = None, mode: str = "overwrite",
                first: Sequence[str] = (), batch_size: int = BATCH_SIZE) -> None:
    """Overwrite ``table`` with ``df``, the ``first`` columns leading, in insert batches."""
    cols = list(first) + [c for c in df.columns if c not in first]
    out = df.select(*cols)
    w = out.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if driver:
        w = w.option("driver", driver)
    w.save()


def slice_starts(counts: DataFrame, slices: int) -> list[int]:
    """First values, after the lowest, of up to ``slices`` ranges that hold about as many rows each.

    ``counts`` holds ``v`` and its number of rows ``n``. A range exceeds the mean
    by at most the rows of its last value, since one value is never split.
    """
    before = F.sum("n").over(Window.orderBy("v")) - F.col("n")
    total = F.sum("n").over(Window.partitionBy())
    placed = counts.where("v is not null").select("v", F.floor(before * slices / total).alias("slice"))
    return sorted(int(r.start) for r in placed.groupBy("slice").agg(F.min("v").alias("start")).collect())[1:]


def slice_conditions(column: str, starts: Sequence[int]) -> list[str]:
    """One SQL condition per slice; together they take every row once, nulls with the first slice."""
    if not starts:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(starts, starts[1:])]
    return [f"{column} < {starts[0]} OR {column} IS NULL", *inner, f"{column} >= {starts[-1]}"]


def read_table(spark: SparkSession, url: str, table: str, *, driver: str | None = None,
               partition_column: str | None = None, num_partitions: int = 8,
               fetch_size: int = FETCH_SIZE, schema: T.StructType | None = None, quote: str = '"') -> DataFrame:
    """Read ``table``; with ``partition_column``, in up to ``num_partitions`` parallel slices.

    The slices follow the row counts of the column's values, which the database
    counts; ``quote`` quotes the column name there (columns written by Spark keep
    their case).
    """
    options = {"fetchsize": str(fetch_size)} | ({"driver": driver} if driver else {})
    if partition_column:
        column = f"{quote}{partition_column}{quote}"
        counts = spark.read.format("jdbc").options(url=url, **options).option(
            "query", f"SELECT {column} AS v, COUNT(*) AS n FROM {table} GROUP BY {column}").load().toDF("v", "n")
        df = spark.read.jdbc(url, table, predicates=slice_conditions(column, slice_starts(counts, num_partitions)), properties=options)
    else:
        df = spark.read.jdbc(url, table, properties=options)
    if schema is not None:
        upper = {c.upper(): c for c in df.columns}
        df = df.select(*[df[upper.get(f.name.upper(), f.name)].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df

"""Shared pieces of the corpus operators: reading, written intermediates, row order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyard.session import fresh_dir


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table of ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    Later jobs start from the files, so a lost executor never causes the work
    before them to run again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, order: str, amount: str) -> DataFrame:
    """Adds ``rows_before`` and ``amount_before``: exact sums over all rows earlier in ``order``.

    Rows are range-partitioned and sorted by ``order``; each task keeps running
    sums, and one small row per partition carries the totals of the partitions
    before it. No task sees more than its own range. Ties in ``order`` are
    placed in any, but one fixed, order. ``amount`` must not be null.
    """
    schema = T.StructType(df.schema.fields + [
        T.StructField("_part", T.IntegerType()), T.StructField("_rows_here", T.LongType()),
        T.StructField("_amount_here", T.LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows, total = TaskContext.get().partitionId(), 0, 0
        for b in batches:
            size = b.column(b.schema.get_field_index(amount)).to_numpy(zero_copy_only=False).astype(np.int64)
            ends = total + np.cumsum(size)
            yield pa.RecordBatch.from_arrays(
                b.columns + [pa.array(np.full(len(size), part, np.int32)), pa.array(rows + np.arange(len(size))),
                             pa.array(ends - size)], names=b.schema.names + ["_part", "_rows_here", "_amount_here"])
            rows += len(size)
            total = int(ends[-1]) if len(size) else total

    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    here = written(df.repartitionByRange(n, order).sortWithinPartitions(order).mapInArrow(add, schema), "running-totals")
    before = parts_before(here.groupBy("_part").agg(F.count("*").alias("n_rows"), F.sum(amount).alias("n_amount")),
                          "_part", {"n_rows": "_rows_off", "n_amount": "_amount_off"})
    return (here.join(F.broadcast(before), "_part")  # one row per partition of the range shuffle
            .withColumn("rows_before", F.col("_rows_here") + F.col("_rows_off"))
            .withColumn("amount_before", F.col("_amount_here") + F.col("_amount_off"))
            .select(*df.columns, "rows_before", "amount_before"))


def parts_before(totals: DataFrame, part: str, sums: dict[str, str]) -> DataFrame:
    """Per partition number, the summed totals of all lower partition numbers."""
    from pyspark.sql import Window

    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(a) for c, a in sums.items()))


def grouped(keys: int, handle: Callable) -> Callable:
    """A task function that calls ``handle`` with the columns of each run of equal leading ``keys`` columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last = None
        for b in batches:
            key = list(zip(*(b.column(i).to_pylist() for i in range(keys))))
            start = 0
            for i in range(b.num_rows):
                if key[i] != last:
                    if last is not None:
                        held.append(b.slice(start, i - start))
                        yield from handle(pa.Table.from_batches(held))
                        held = []
                    last, start = key[i], i
            held.append(b.slice(start))
        if last is not None:
            yield from handle(pa.Table.from_batches(held))

    return run

"""Contiguous shards of nearly equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.llm.common import read, running_totals


def balanced_shards(df: DataFrame, order: str, size: str, shards: int) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows keep their order: every shard is one contiguous range of ``order``.
    Cuts lie at equal fractions of the summed ``size``, and a row goes to the
    shard in which its middle byte falls, so a shard misses its target by half
    a row at each end at most. A row larger than a shard leaves the shards it
    covers empty. ``size`` must be positive. Columns of ``df`` with the new names are replaced.
    """
    df = df.drop("shard", "slot", "rows_before", "amount_before", "first_row")
    placed = running_totals(df, order, size)
    total = placed.agg(F.sum(size)).first()[0] or 1
    middle = (2 * F.col("amount_before") + F.col(size)).cast("decimal(38,0)")
    placed = placed.withColumn("shard", F.floor(middle * shards / (2 * total)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return (placed.join(F.broadcast(first), "shard")  # one row per shard
            .select(*df.columns, "shard", (F.col("rows_before") - F.col("first_row")).alias("slot")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored documents in 16 shards of nearly equal UTF-8 bytes (one more per document, as for a line end)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return balanced_shards(docs, "doc_id", "size", 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

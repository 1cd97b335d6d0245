"""Stored HTTP responses: one row per response, ``body`` as JSON text.

Responses are always stored before they are decoded, so a recomputed task
never re-fetches. ``parsed_responses`` turns the text into a variant column,
``doc``, once; every decoder then takes the parts it needs from the stored
variant. Decoders given rows with a ``body`` parse that instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.operators.joins import bounded_broadcast
from panelyard.session import fresh_dir

#: Numbers that JSON lacks but services write; they count as null.
NOT_A_NUMBER = r"(?<=[:\[,]\s{0,9})(NaN|-?Infinity)(?=\s*[,\]}])"
#: Datasets requested as one cube with all their series.
CUBE_REQUESTS = ("body_weight", "ptr")
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def spread(payloads: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread responses over at least ``min_partitions`` tasks before decoding.

    Decoding is dominated by JSON parsing, one response per row. A payload
    table stored in few large row groups would otherwise be parsed by a
    couple of tasks; a round-robin repartition is added only when the scan
    has fewer partitions than the cluster can run at once.
    """
    n = min_partitions or payloads.sparkSession.sparkContext.defaultParallelism
    return payloads.repartition(n) if payloads.rdd.getNumPartitions() < n else payloads


def parse_body(body: Column) -> Column:
    """JSON text as a variant; null when it is not complete JSON."""
    unusual = body.contains("NaN") | body.contains("Infinity")
    return F.try_parse_json(F.when(unusual, F.regexp_replace(body, NOT_A_NUMBER, "null")).otherwise(body))


@contextmanager
def repeated_keys_allowed(spark: SparkSession):
    """While inside, an object that repeats a key parses, with the key's last value."""
    before = spark.conf.get(REPEATED_KEYS)
    spark.conf.set(REPEATED_KEYS, "true")
    try:
        yield
    finally:
        spark.conf.set(REPEATED_KEYS, before)


def with_documents(payloads: DataFrame) -> DataFrame:
    """Responses with ``doc``, the parsed body, in place of ``body``."""
    if "doc" in payloads.columns:
        return payloads
    with repeated_keys_allowed(payloads.sparkSession):  # read when the column is resolved
        return payloads.withColumn("doc", parse_body(F.col("body"))).drop("body")


def parsed_responses(payloads: DataFrame) -> DataFrame:
    """Responses with ``doc``, each body parsed once and written to a new shared folder."""
    if "doc" in payloads.columns:
        return payloads
    spark, path = payloads.sparkSession, fresh_dir(payloads.sparkSession, "responses")
    parsed = with_documents(spread(payloads))
    parsed.write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def request_name(dataset: Column, indicator: Column) -> Column:
    """What a response answers, within its source and run: an indicator, or a whole body-weight or tax-rate cube.

    Responses of one request are read together, as its pages or fallback candidates.
    """
    return F.when(dataset.isin(*CUBE_REQUESTS), F.concat(F.lit("*"), dataset)).otherwise(F.coalesce(indicator, F.lit("")))


def ok_responses(payloads: DataFrame) -> DataFrame:
    """Responses with HTTP status 200."""
    return payloads.where(F.col("status") == F.lit(200))


def run_order(payloads: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per run: its earliest ``fetched_at``; runs apply in that order, then by id.

    Late rows of a run (fetched days after the rest) do not move the run,
    because the earliest fetch time is used.
    """
    return payloads.groupBy(*by).agg(F.min("fetched_at").alias("run_started_at"))


def attach_run_order(obs: DataFrame, payloads: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Add ``run_started_at`` to observations carrying ``run_id`` (runs are few: broadcast)."""
    return obs.join(bounded_broadcast(run_order(payloads, by)), on=list(by), how="inner")

"""Keyed upserts and ordered batch application.

Plain Parquet has no ``MERGE``; an upsert is a pure function of the stored
rows and the batch -- stored rows whose key is absent from the batch, plus
the batch -- written as a new snapshot (see ``plans.store``). Nothing is
ever deleted, a null in the batch overwrites a stored value, and a rerun
with the same inputs changes only ``load_ts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyard.catalogs import KEY
from panelyard.operators.joins import bounded_broadcast


def keyed_upsert(stored: DataFrame | None, batch: DataFrame, key: Sequence[str] = KEY,
                 broadcast_batch_keys: bool = False) -> DataFrame:
    """Stored rows not in the batch, plus every batch row (columns of the batch).

    By default the anti-join shuffles both sides on the key. A caller whose
    batch is already materialized (a snapshot) can set
    ``broadcast_batch_keys``: the batch keys are then broadcast when a
    bounded count proves them small, and the stored table is not shuffled.
    """
    if stored is None:
        return batch
    keys = batch.select(*key)
    if broadcast_batch_keys:
        keys = bounded_broadcast(keys)
    kept = stored.join(keys, on=list(key), how="left_anti")
    return kept.select(*batch.columns).unionByName(batch)


def with_load_ts(df: DataFrame, load_ts) -> DataFrame:
    """One load timestamp for every written row."""
    return df.withColumn("load_ts", F.lit(load_ts).cast("timestamp"))


def latest_batch_mean(obs: DataFrame, order: Sequence[str | Column], key: Sequence[str] = KEY,
                      batch: Sequence[str] = ("run_id",)) -> DataFrame:
    """Apply batches in order: each key takes the mean of the last batch holding it.

    ``obs`` has the key, ``value`` and the batch columns; ``order`` are
    per-batch sort columns (for example the batch's earliest fetch time, then
    its id). Each batch is averaged per key (nulls ignored, all-null gives
    null), then the latest batch per key wins, even with a null value. Both
    steps are aggregations, so partial aggregation absorbs hot keys.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    order_names = [f"_o{i}" for i in range(len(order_cols))]
    per_batch = (
        obs.select(*key, "value", *[c.alias(n) for c, n in zip(order_cols, order_names)])
        .groupBy(*key, *order_names)
        .agg(F.avg("value").alias("value"))
    )
    last = F.max_by(F.col("value"), F.struct(*[F.col(n) for n in order_names]))
    return per_batch.groupBy(*key).agg(last.alias("value"))

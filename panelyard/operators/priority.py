"""Source priority: one row per key from the best-ranked source.

Priority ignores the value: a null from a better source wins. The choice is
an aggregate (``min_by``) rather than a ranked window, so it is combined
map-side and a hot key never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyard.catalogs import KEY, SOURCE_PRIORITY


def source_rank(source: Column, priority: Sequence[str] = SOURCE_PRIORITY) -> Column:
    """0, 1, 2 ... for listed sources in order; unlisted sources rank after them."""
    expr = F.lit(len(priority))
    for i in reversed(range(len(priority))):
        expr = F.when(source == F.lit(priority[i]), F.lit(i)).otherwise(expr)
    return expr


def priority_order(source: Column, priority: Sequence[str] = SOURCE_PRIORITY) -> Column:
    """Sort key ``(rank, source)``: the smallest is the preferred source."""
    return F.struct(source_rank(source, priority).alias("r"), source.alias("s"))


def pick_by_priority(df: DataFrame, key: Sequence[str] = KEY, carry: Sequence[str] = ("value", "source"),
                     priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """One row per key: the ``carry`` columns of the best-ranked source row."""
    chosen = F.min_by(F.struct(*[F.col(c) for c in carry]), priority_order(F.col("source"), priority))
    return df.groupBy(*key).agg(chosen.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in carry])

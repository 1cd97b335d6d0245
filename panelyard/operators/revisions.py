"""Revisions and cross-source comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyard.catalogs import KEY, SOURCE_PRIORITY
from panelyard.operators.priority import priority_order


def latest_revision(records: DataFrame, key: Sequence[str], value: str = "value", ts: str = "fetched_at",
                    run: str = "run_id") -> DataFrame:
    """Per key: the most recently fetched value and how often it was revised.

    The latest ``ts`` wins; ties go to the larger value, nulls last.
    ``versions`` counts distinct non-null values, ``runs`` distinct runs.
    """
    order = F.struct(F.col(ts), F.col(value).isNotNull(), F.col(value))
    return records.groupBy(*key).agg(
        F.max_by(F.col(value), order).alias("value"),
        F.max(F.col(ts)).alias("fetched_at"),
        F.countDistinct(F.col(value)).alias("versions"),
        F.countDistinct(F.col(run)).alias("runs"),
    )


def source_disagreement(staged: DataFrame, key: Sequence[str] = KEY,
                        priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """Keys held by two or more sources with non-null values: spread and the winner.

    The winner is the source priority's choice over every row of the key,
    whatever its value. One aggregation, so no join back is needed.
    """
    agg = staged.groupBy(*key).agg(
        F.countDistinct(F.when(F.col("value").isNotNull(), F.col("source"))).alias("sources"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min_by(F.col("source"), priority_order(F.col("source"), priority)).alias("winner"),
    )
    return agg.where(F.col("sources") >= 2).select(
        *key, "sources", "min_value", "max_value",
        (F.col("max_value") - F.col("min_value")).alias("spread"), "winner",
    )

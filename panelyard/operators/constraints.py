"""Declared keys and required columns, checked as a violations table.

Parquet enforces no keys, so every snapshot is checked before it becomes
current: one row per violation ``(table, rule, key, rows)``; empty when all
rules hold. Each rule is one aggregation over the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelyard.functions.text import joined_key

VIOLATION_COLUMNS = ("table", "rule", "key", "rows")


def duplicate_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Keys held by more than one row."""
    return (
        df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table"), F.lit("duplicate_key").alias("rule"),
                joined_key(*key).alias("key"), F.col("rows").cast("long"))
    )


def null_columns(df: DataFrame, table: str, key: Sequence[str], required: Sequence[str]) -> DataFrame:
    """Rows with a null in a required column, counted per key text."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    return (
        df.where(cond).groupBy(joined_key(*key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table"), F.lit("null_column").alias("rule"), "key", F.col("rows").cast("long"))
    )


def bad_length(df: DataFrame, table: str, key: Sequence[str], column: str, length: int) -> DataFrame:
    """Rows whose ``column`` is not exactly ``length`` characters."""
    cond = F.col(column).isNull() | (F.length(F.col(column)) != F.lit(length))
    return (
        df.where(cond).groupBy(joined_key(*key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table"), F.lit("bad_length").alias("rule"), "key", F.col("rows").cast("long"))
    )


def check_table(df: DataFrame, table: str, key: Sequence[str], required: Sequence[str] = (),
                lengths: dict[str, int] | None = None) -> DataFrame:
    """Every violation of a table: duplicate keys, nulls in key or required columns, lengths."""
    parts = [duplicate_keys(df, table, key), null_columns(df, table, key, list(key) + list(required))]
    for col, n in (lengths or {}).items():
        parts.append(bad_length(df, table, key, col, n))
    return reduce(lambda a, b: a.unionByName(b), parts)


def breaks_constraints(df: DataFrame, key: Sequence[str], required: Sequence[str] = (),
                       lengths: dict[str, int] | None = None) -> bool:
    """Whether any row breaks the key, required-column or length rules, in one aggregation.

    The same rules as ``check_table``, answered as yes or no: one shuffle on
    the key, and at most one row is read back.
    """
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in list(key) + list(required)])
    for col, n in (lengths or {}).items():
        bad = bad | F.col(col).isNull() | (F.length(F.col(col)) != F.lit(n))
    agg = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max(bad.cast("int")).alias("_bad"))
    return len(agg.where((F.col("_n") > 1) | (F.col("_bad") == 1)).limit(1).collect()) > 0


def has_violations(violations: DataFrame) -> bool:
    """True when the violations table has at least one row (reads one row)."""
    return len(violations.limit(1).collect()) > 0


class ConstraintViolation(RuntimeError):
    """Raised when a snapshot breaks a declared key or required column."""

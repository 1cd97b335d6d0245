"""Stacking extracts and tagging staging tables with their source."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_by_name(frames: Iterable[DataFrame | None]) -> DataFrame | None:
    """``UNION ALL`` by column name, skipping missing inputs; None when none is given."""
    present = [f for f in frames if f is not None]
    if not present:
        return None
    return reduce(lambda a, b: a.unionByName(b), present)


def tag_sources(tables: Mapping[str, DataFrame | None], columns: Iterable[str] = ("country", "year", "indicator", "value")) -> DataFrame | None:
    """Each existing table cast to the observation types and tagged with its source."""
    casts = {"country": "string", "year": "int", "indicator": "string", "value": "double"}
    tagged = []
    for source, df in tables.items():
        if df is None:
            continue
        cols = [F.col(c).cast(casts.get(c, "string")).alias(c) if c in casts else F.col(c) for c in columns]
        tagged.append(df.select(*cols, F.lit(source).alias("source")))
    return stack_by_name(tagged)


def split_by_source(staged: DataFrame, sources: Iterable[str] = ("who", "worldbank", "sdmx")) -> dict[str, DataFrame]:
    """A combined staging table viewed as one table per source (a filter each)."""
    return {s: staged.where(F.col("source") == s).drop("source") for s in sources}

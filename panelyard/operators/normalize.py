"""Normalisers: alias resolution, text keys, lenient numbers, duplicate means.

One function serves the three sources; the differences are options:

* WHO tables resolve their columns through alias lists and drop null values;
* World Bank tables need all four columns, else give an empty table;
* SDMX tables rename fixed columns, fail on a missing one and keep null
  values (a key whose values are all null keeps one null row).

Duplicates are averaged per key without weights: strata and totals in a
response are averaged together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.catalogs import KEY, WHO_ALIASES
from panelyard.functions.numbers import as_value, as_year
from panelyard.functions.text import country_key, indicator_key
from panelyard.schemas import OBSERVATION

SDMX_COLUMNS = {"country": "LOCATION", "year": "TIME_PERIOD", "indicator": "INDICATOR", "value": "OBS_VALUE"}
WORLDBANK_COLUMNS = {"country": "countryiso3code", "year": "date", "indicator": "indicator_value", "value": "value"}


def empty_observations(spark) -> DataFrame:
    return spark.createDataFrame([], OBSERVATION)


def pick_first_present(columns: Sequence[str], candidates: Sequence[str]) -> str | None:
    """The first candidate that is a column name, compared case-sensitively."""
    for c in candidates:
        if c in columns:
            return c
    return None


def resolve_by_position(df: DataFrame, mapping: Mapping[str, str | None], keep: Sequence[str] = ()) -> DataFrame:
    """Select ``mapping`` targets from their source columns, matched by position.

    Columns are renamed positionally first, so frames holding names that
    differ only by case (``value`` and ``Value``) stay unambiguous.
    """
    cols = list(df.columns)
    tmp = df.toDF(*[f"_c{i}" for i in range(len(cols))])
    sel = []
    for target, source in mapping.items():
        if source is None:
            continue
        sel.append(F.col(f"_c{cols.index(source)}").alias(target))
    for k in keep:
        sel.append(F.col(f"_c{cols.index(k)}").alias(k))
    return tmp.select(*sel)


def clean_observations(df: DataFrame, *, drop_null_values: bool = True, upper_country: bool = True,
                       extra: Sequence[str] = ()) -> DataFrame:
    """Canonical ``country, year, indicator, value`` (plus ``extra``) before averaging.

    Country is stripped (and upper-cased), indicator stripped, value and year
    parsed leniently; rows with a null key (and, optionally, a null value)
    are dropped.
    """
    country = country_key(F.col("country")) if upper_country else F.col("country").cast("string")
    out = df.select(
        country.alias("country"),
        as_year(df, "year").alias("year"),
        indicator_key(F.col("indicator")).alias("indicator"),
        as_value(df, "value").alias("value"),
        *[F.col(c) for c in extra],
    )
    subset = list(KEY) + (["value"] if drop_null_values else [])
    return out.dropna(subset=subset)


def mean_per_key(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """One row per key, value the unweighted mean of non-null values."""
    return df.groupBy(*key).agg(F.avg("value").alias("value"))


def normalize_who(df: DataFrame, aliases: Mapping[str, Sequence[str]] = WHO_ALIASES,
                  default_indicator: str = "unknown") -> DataFrame:
    """WHO table -> averaged observations.

    Country, year and value are taken from the first present alias. No table
    (``None``) or a missing value column gives an empty one; a missing country or
    year column is an error, a missing indicator column gives
    ``default_indicator``.
    """
    if df is None:
        return empty_observations(SparkSession.active())
    cols = df.columns
    picked = {t: pick_first_present(cols, aliases[t]) for t in ("country", "year", "value", "indicator")}
    for t in ("country", "year"):
        if picked[t] is None:
            raise ValueError(f"WHO table has no {t} column (tried {', '.join(aliases[t])})")
    if picked["value"] is None:
        return empty_observations(df.sparkSession)
    base = resolve_by_position(df, picked)
    if picked["indicator"] is None:
        base = base.withColumn("indicator", F.lit(default_indicator))
    return mean_per_key(clean_observations(base))


def normalize_worldbank(df: DataFrame, columns: Mapping[str, str] = WORLDBANK_COLUMNS) -> DataFrame:
    """World Bank table -> averaged observations; empty unless all four columns exist."""
    if df is None or any(src not in df.columns for src in columns.values()):
        return empty_observations(SparkSession.active())
    base = resolve_by_position(df, dict(columns))
    return mean_per_key(clean_observations(base))


def normalize_sdmx(df: DataFrame, columns: Mapping[str, str] = SDMX_COLUMNS) -> DataFrame:
    """SDMX table -> observations averaged per key, null values kept; no table (``None``) gives an empty one."""
    if df is None:
        return empty_observations(SparkSession.active())
    mapping = {}
    for target, src in columns.items():
        if src in df.columns:
            mapping[target] = src
        elif target in df.columns:
            mapping[target] = target
        else:
            raise ValueError(f"SDMX table has no {src} column")
    base = resolve_by_position(df, mapping)
    return mean_per_key(clean_observations(base, drop_null_values=False))


def year_window(df: DataFrame, year_min: int | None = None, year_max: int | None = None,
                year_col: str = "year") -> DataFrame:
    """Rows with ``year_min <= year <= year_max`` (bounds optional); null years dropped."""
    cond = F.col(year_col).isNotNull()
    if year_min is not None:
        cond = cond & (F.col(year_col) >= F.lit(year_min))
    if year_max is not None:
        cond = cond & (F.col(year_col) <= F.lit(year_max))
    return df.where(cond)

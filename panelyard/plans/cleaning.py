"""Cleaning jobs over the landed flat extracts (WHO facts, World Bank records, SDMX rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.catalogs import WHO_ALIASES, YEAR_MIN
from panelyard.functions.numbers import as_value, lenient_number, lenient_year
from panelyard.operators.normalize import (
    clean_observations, normalize_sdmx, normalize_who, normalize_worldbank, pick_first_present,
    resolve_by_position, year_window as keep_years,
)
from panelyard.operators.profile import strata_spread as spread_of_strata
from panelyard.operators.union import stack_by_name
from panelyard.plans.inputs import Warehouse
from panelyard.plans.sql_text import number as _num, real as _real, strip as _strip, upper as _upper, year as _year


def coerce_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per WHO fact: lenient year and value, and whether each text parsed."""
    facts = Warehouse(spark, base_dir).table("gho_facts")
    year = lenient_year(F.col("TimeDim"))
    value = lenient_number(F.col("Value"))
    return facts.select(
        "fact_id", year.alias("year"), value.alias("value"),
        (F.col("TimeDim").isNotNull() & year.isNotNull()).alias("year_ok"),
        (F.col("Value").isNotNull() & value.isNotNull()).alias("value_ok"),
    )


def normalize_gho_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """WHO facts averaged per country, year and indicator, ordered by indicator, country, year."""
    facts = Warehouse(spark, base_dir).table("gho_facts")
    return normalize_who(facts).orderBy("indicator", "country", "year")


def normalize_wdi_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """World Bank records averaged per country, year and indicator label."""
    return normalize_worldbank(Warehouse(spark, base_dir).table("wdi_records"))


def normalize_sdmx_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """SDMX rows averaged per key, keeping keys whose values are all null."""
    return normalize_sdmx(Warehouse(spark, base_dir).table("sdmx_rows"))


def stack_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three cleaned extracts tagged with their source and stacked by name."""
    wh = Warehouse(spark, base_dir)
    parts = [
        normalize_who(wh.table("gho_facts")).withColumn("source", F.lit("who")),
        normalize_worldbank(wh.table("wdi_records")).withColumn("source", F.lit("worldbank")),
        normalize_sdmx(wh.table("sdmx_rows")).withColumn("source", F.lit("sdmx")),
    ]
    return stack_by_name(parts)


def duplicate_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per exact World Bank key: rows, non-null values and their unweighted mean."""
    rec = Warehouse(spark, base_dir).table("wdi_records")
    v = as_value(rec, "value")
    return rec.groupBy("countryiso3code", "date", "indicator_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(v).alias("values"), F.avg(v).alias("value"))


def year_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged observations with year at or above the floor (inclusive)."""
    return keep_years(Warehouse(spark, base_dir).table("staged_obs"), YEAR_MIN)


def strata_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far WHO strata differ per key before they are averaged together."""
    facts = Warehouse(spark, base_dir).table("gho_facts")
    picked = {t: pick_first_present(facts.columns, WHO_ALIASES[t]) for t in ("country", "year", "value", "indicator")}
    base = resolve_by_position(facts, picked, keep=("Dim1", "Dim2"))
    rows = clean_observations(base, extra=("Dim1", "Dim2"))
    return spread_of_strata(rows)


# -- reference SQL (DuckDB dialect) over the same tables ----------------------


COERCE_VALUES_SQL = f"""
SELECT fact_id, {_year('TimeDim')} AS year, {_num('Value')} AS value,
       (TimeDim IS NOT NULL AND {_year('TimeDim')} IS NOT NULL) AS year_ok,
       (Value IS NOT NULL AND {_num('Value')} IS NOT NULL) AS value_ok
FROM gho_facts
"""

NORMALIZE_GHO_FACTS_SQL = f"""
SELECT country, year, indicator, avg(value) AS value FROM (
  SELECT {_upper(_strip('SpatialDim'))} AS country, {_year('TimeDim')} AS year,
         {_strip('IndicatorCode')} AS indicator, {_real('NumericValue')} AS value
  FROM gho_facts) t
WHERE country IS NOT NULL AND year IS NOT NULL AND indicator IS NOT NULL AND value IS NOT NULL
GROUP BY country, year, indicator
ORDER BY indicator, country, year
"""

NORMALIZE_WDI_RECORDS_SQL = f"""
SELECT country, year, indicator, avg(value) AS value FROM (
  SELECT {_upper(_strip('countryiso3code'))} AS country, {_year('date')} AS year,
         {_strip('indicator_value')} AS indicator, {_real('value')} AS value
  FROM wdi_records) t
WHERE country IS NOT NULL AND year IS NOT NULL AND indicator IS NOT NULL AND value IS NOT NULL
GROUP BY country, year, indicator
"""

NORMALIZE_SDMX_ROWS_SQL = f"""
SELECT country, year, indicator, avg(value) AS value FROM (
  SELECT {_upper(_strip('LOCATION'))} AS country, {_year('TIME_PERIOD')} AS year,
         {_strip('INDICATOR')} AS indicator, {_num('OBS_VALUE')} AS value
  FROM sdmx_rows) t
WHERE country IS NOT NULL AND year IS NOT NULL AND indicator IS NOT NULL
GROUP BY country, year, indicator
"""

STACK_EXTRACTS_SQL = f"""
SELECT country, year, indicator, value, 'who' AS source FROM ({NORMALIZE_GHO_FACTS_SQL}) a
UNION ALL
SELECT country, year, indicator, value, 'worldbank' AS source FROM ({NORMALIZE_WDI_RECORDS_SQL}) b
UNION ALL
SELECT country, year, indicator, value, 'sdmx' AS source FROM ({NORMALIZE_SDMX_ROWS_SQL}) c
"""

DUPLICATE_MEAN_SQL = f"""
SELECT countryiso3code, date, indicator_id, count(*) AS n, count({_real('value')}) AS "values",
       avg({_real('value')}) AS value
FROM wdi_records GROUP BY countryiso3code, date, indicator_id
"""

YEAR_WINDOW_SQL = """
SELECT country, year, indicator, value, load_ts, source FROM staged_obs WHERE year >= 1990
"""

STRATA_SPREAD_SQL = f"""
SELECT country, year, indicator,
       count(DISTINCT CASE WHEN Dim1 IS NOT NULL AND Dim2 IS NOT NULL THEN Dim1 || chr(0) || Dim2 END) AS strata,
       count(*) AS rows, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (
  SELECT {_upper(_strip('SpatialDim'))} AS country, {_year('TimeDim')} AS year,
         {_strip('IndicatorCode')} AS indicator, {_real('NumericValue')} AS value, Dim1, Dim2
  FROM gho_facts) t
WHERE country IS NOT NULL AND year IS NOT NULL AND indicator IS NOT NULL AND value IS NOT NULL
GROUP BY country, year, indicator
"""

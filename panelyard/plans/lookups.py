"""Country lookups: allow-list, code-to-name mapping and rows lost at the dimension join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.operators.joins import allow_list, bounded_broadcast, name_lookup
from panelyard.plans.inputs import Warehouse
from panelyard.plans.marts import dimension_rows
from panelyard.plans.sql_text import upper as _upper


def country_allow_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """WHO facts whose area code is listed exactly, with the country name."""
    wh = Warehouse(spark, base_dir)
    facts = wh.table("gho_facts").select("fact_id", "SpatialDim")
    kept = allow_list(facts.withColumn("iso3", F.col("SpatialDim")), "SpatialDim", wh.countries)
    return kept.select("fact_id", "iso3", "country_name")


def country_name_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct WHO area code with its name, or the code itself when unlisted."""
    wh = Warehouse(spark, base_dir)
    codes = wh.table("gho_facts").select("SpatialDim").where(F.col("SpatialDim").isNotNull()).distinct()
    return name_lookup(codes, "SpatialDim", wh.countries)


def unmatched_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long-mart rows lost at the dimension join, counted per country text."""
    wh = Warehouse(spark, base_dir)
    names = dimension_rows(wh.countries).select(F.col("country_name").alias("_name"))
    long = wh.table("mart_rows").where(F.col("country").isNotNull())
    lost = long.join(bounded_broadcast(names), F.col("country") == F.col("_name"), "left_anti")
    return lost.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))


# -- reference SQL (DuckDB dialect) over the same tables ----------------------


COUNTRY_ALLOW_LIST_SQL = """
SELECT f.fact_id, c.iso3, c.country_name FROM gho_facts f JOIN country_list c ON f.SpatialDim = c.iso3
"""

COUNTRY_NAME_LOOKUP_SQL = """
SELECT d.code, coalesce(c.country_name, d.code) AS country, c.iso3 IS NOT NULL AS mapped
FROM (SELECT DISTINCT SpatialDim AS code FROM gho_facts WHERE SpatialDim IS NOT NULL) d
LEFT JOIN country_list c ON d.code = c.iso3
"""

UNMATCHED_COUNTRIES_SQL = f"""
SELECT country, count(*) AS rows FROM mart_rows m
WHERE country IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM country_list c WHERE {_upper('c.country_name')} = m.country)
GROUP BY country
"""

"""Jobs over the stored staging and mart rows: union, priority, upserts, checks, comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.catalogs import KEY
from panelyard.operators.constraints import check_table
from panelyard.operators.normalize import normalize_sdmx
from panelyard.operators.revisions import latest_revision as latest_per_key
from panelyard.operators.revisions import source_disagreement as disagreement
from panelyard.operators.union import split_by_source, stack_by_name, tag_sources
from panelyard.plans.ingest import load_staging
from panelyard.plans.inputs import Warehouse
from panelyard.plans.marts import choose_sources
from panelyard.plans.store import SnapshotStore
from panelyard.session import fresh_dir, utc_now


def tagged_source_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-source staging tables that exist, each row tagged with its source."""
    staged = Warehouse(spark, base_dir).optional("staged_obs")
    tables = split_by_source(staged) if staged is not None else {}
    out = tag_sources(tables)
    if out is None:
        from panelyard.schemas import OBSERVATION
        return spark.createDataFrame([], OBSERVATION).withColumn("source", F.lit(None).cast("string"))
    return out


def source_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per key from the best source: sdmx, worldbank, who, then others by name."""
    staged = Warehouse(spark, base_dir).table("staged_obs")
    return choose_sources(staged, year_min=None)


def source_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys held by several sources with non-null values: spread and priority winner."""
    staged = Warehouse(spark, base_dir).table("staged_obs").dropna(subset=list(KEY))
    return disagreement(staged)


def latest_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per World Bank key: the most recently fetched value and its revision counts."""
    rec = Warehouse(spark, base_dir).table("wdi_records")
    rec = rec.where(F.col("countryiso3code").isNotNull() & (F.col("countryiso3code") != ""))
    return latest_per_key(rec, ["countryiso3code", "date", "indicator_id"])


def constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations of the declared keys and required columns of the stored tables."""
    wh = Warehouse(spark, base_dir)
    parts = [
        check_table(wh.table("staged_obs"), "staged_obs", ["source", "country", "year", "indicator"]),
        check_table(wh.table("mart_rows"), "mart_rows", list(KEY), required=["source"]),
        check_table(wh.countries, "country_list", ["iso3"], lengths={"iso3": 3}),
    ]
    return stack_by_name(parts)


def staging_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned SDMX rows merged as one batch into the stored SDMX staging rows."""
    wh = Warehouse(spark, base_dir)
    store = SnapshotStore(spark, fresh_dir(spark, "staging_upsert"))
    batch = store.write("batch_sdmx", normalize_sdmx(wh.table("sdmx_rows")))
    return load_staging(store, "sdmx", wh.staged("sdmx"), batch, utc_now())


# -- reference SQL (DuckDB dialect) over the same tables ----------------------

_RANK = "CASE source WHEN 'sdmx' THEN 0 WHEN 'worldbank' THEN 1 WHEN 'who' THEN 2 ELSE 3 END"

TAGGED_SOURCE_UNION_SQL = """
SELECT country, year, indicator, value, source FROM staged_obs WHERE source IN ('who', 'worldbank', 'sdmx')
"""

SOURCE_PRIORITY_SQL = f"""
SELECT country, year, indicator, value, source FROM (
  SELECT *, row_number() OVER (PARTITION BY country, year, indicator ORDER BY {_RANK}, source) AS rn
  FROM staged_obs WHERE country IS NOT NULL AND year IS NOT NULL AND indicator IS NOT NULL) t
WHERE rn = 1
"""

SOURCE_DISAGREEMENT_SQL = f"""
WITH k AS (
  SELECT country, year, indicator,
         count(DISTINCT CASE WHEN value IS NOT NULL THEN source END) AS sources,
         min(value) AS min_value, max(value) AS max_value
  FROM staged_obs WHERE country IS NOT NULL AND year IS NOT NULL AND indicator IS NOT NULL
  GROUP BY country, year, indicator)
SELECT k.country, k.year, k.indicator, k.sources, k.min_value, k.max_value,
       k.max_value - k.min_value AS spread, p.source AS winner
FROM k JOIN ({SOURCE_PRIORITY_SQL}) p USING (country, year, indicator)
WHERE k.sources >= 2
"""

LATEST_REVISION_SQL = """
WITH r AS (SELECT * FROM wdi_records WHERE countryiso3code IS NOT NULL AND countryiso3code <> ''),
top AS (
  SELECT * FROM (
    SELECT countryiso3code, date, indicator_id, value, fetched_at,
           row_number() OVER (PARTITION BY countryiso3code, date, indicator_id
                              ORDER BY fetched_at DESC, value DESC NULLS LAST) AS rn
    FROM r) t WHERE rn = 1),
cnt AS (
  SELECT countryiso3code, date, indicator_id, count(DISTINCT value) AS versions, count(DISTINCT run_id) AS runs
  FROM r GROUP BY countryiso3code, date, indicator_id)
SELECT t.countryiso3code, t.date, t.indicator_id, t.value, t.fetched_at, c.versions, c.runs
FROM top t JOIN cnt c
  ON t.countryiso3code = c.countryiso3code AND t.date IS NOT DISTINCT FROM c.date
 AND t.indicator_id IS NOT DISTINCT FROM c.indicator_id
"""


def _violations_sql(table: str, key: list[str], required: list[str], lengths: dict[str, int]) -> str:
    kt = "concat_ws('|', " + ", ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key) + ")"
    keys = ", ".join(key)
    nulls = " OR ".join(f"{c} IS NULL" for c in key + required)
    parts = [
        f"SELECT '{table}' AS \"table\", 'duplicate_key' AS rule, {kt} AS key, count(*) AS rows "
        f"FROM {table} GROUP BY {keys} HAVING count(*) > 1",
        f"SELECT '{table}', 'null_column', {kt}, count(*) FROM {table} WHERE {nulls} GROUP BY {kt}",
    ]
    for c, n in lengths.items():
        parts.append(f"SELECT '{table}', 'bad_length', {kt}, count(*) FROM {table} "
                     f"WHERE {c} IS NULL OR length({c}) <> {n} GROUP BY {kt}")
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_CHECK_SQL = "\nUNION ALL\n".join([
    _violations_sql("staged_obs", ["source", "country", "year", "indicator"], [], {}),
    _violations_sql("mart_rows", ["country", "year", "indicator"], ["source"], {}),
    _violations_sql("country_list", ["iso3"], [], {"iso3": 3}),
])

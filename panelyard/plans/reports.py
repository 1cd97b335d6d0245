"""Audit and profile reports: step log, counts, coverage, distinct values, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelyard.operators.profile import approx_coverage, coverage_profile as profile_by, distinct_values as distinct_of
from panelyard.operators.profile import repeatable_sample
from panelyard.plans import audit
from panelyard.plans.inputs import Warehouse


def run_log_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest state of each step run, folded from the append-only step events."""
    return audit.fold_events(Warehouse(spark, base_dir).table("step_events"))


def stopped_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs that stopped or failed, with the last finished and the first step to redo."""
    return audit.stopped_runs(run_log_latest(spark, base_dir))


def step_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished step durations per step name, with failure counts."""
    return audit.step_durations(run_log_latest(spark, base_dir))


def table_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of each stored table (staging split by source) and their total."""
    from pyspark.sql import types as T

    wh = Warehouse(spark, base_dir)
    staged = wh.optional("staged_obs")
    sources = ("who", "worldbank", "sdmx")
    rows: list[tuple[str, int | None]] = []
    if staged is None:
        rows += [(f"staged_obs_{s}", None) for s in sources]
    else:
        # one grouped count gives the three per-source staging tables (a handful of rows back)
        counts = {r["source"]: int(r["n"]) for r in
                  staged.where(staged["source"].isin(*sources)).groupBy("source").count()
                  .withColumnRenamed("count", "n").collect()}
        rows += [(f"staged_obs_{s}", counts.get(s, 0)) for s in sources]
    for name in ("mart_rows", "country_list"):
        df = wh.optional(name)
        rows.append((name, None if df is None else int(df.count())))
    rows.append(("total", sum(n or 0 for _, n in rows)))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def coverage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source and indicator of staging: rows, distinct countries and years, year range."""
    return profile_by(Warehouse(spark, base_dir).table("staged_obs"))


def approx_coverage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per WHO indicator code: exact rows, approximate distinct countries and keys."""
    facts = Warehouse(spark, base_dir).table("gho_facts")
    return approx_coverage(facts, "IndicatorCode", "SpatialDim", ["SpatialDim", "TimeDim", "Dim1", "Dim2"])


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct indicators and countries of the long mart, exactly as stored."""
    return distinct_of(Warehouse(spark, base_dir).table("mart_rows"), {"indicator": "indicator", "country": "country"})


def preview_sample(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable sample of up to ten distinct long-mart rows."""
    return repeatable_sample(Warehouse(spark, base_dir).table("mart_rows"), 10, seed)


# -- reference SQL (DuckDB dialect) over the same tables ----------------------

RUN_LOG_LATEST_SQL = """
SELECT step_id,
  first(run_id ORDER BY event_ts DESC, event_id DESC) AS run_id,
  first(step ORDER BY event_ts DESC, event_id DESC) AS step,
  first(event_ts ORDER BY event_ts, event_id) FILTER (WHERE kind = 'start') AS start_ts,
  first(event_ts ORDER BY event_ts DESC, event_id DESC) FILTER (WHERE kind = 'end') AS end_ts,
  first(status ORDER BY event_ts DESC, event_id DESC) FILTER (WHERE kind = 'end') AS status,
  first(rows_in ORDER BY event_ts, event_id) FILTER (WHERE kind = 'start') AS rows_in,
  first(rows_out ORDER BY event_ts DESC, event_id DESC) FILTER (WHERE kind IN ('end', 'rows_out')) AS rows_out,
  first(error_msg ORDER BY event_ts DESC, event_id DESC) FILTER (WHERE kind = 'end') AS error_msg
FROM step_events GROUP BY step_id
"""

STOPPED_RUNS_SQL = f"""
WITH log AS ({RUN_LOG_LATEST_SQL})
SELECT run_id,
  first(step ORDER BY start_ts DESC NULLS LAST, step_id DESC) FILTER (WHERE status = 'OK') AS last_ok_step,
  first(step ORDER BY start_ts NULLS FIRST, step_id) FILTER (WHERE status IS NULL OR status <> 'OK') AS redo_step,
  coalesce(first(status ORDER BY start_ts NULLS FIRST, step_id)
           FILTER (WHERE status IS NULL OR status <> 'OK') = 'ERROR', false) AS failed
FROM log GROUP BY run_id
HAVING count(*) FILTER (WHERE status IS NULL OR status <> 'OK') > 0
"""

STEP_DURATIONS_SQL = f"""
WITH log AS ({RUN_LOG_LATEST_SQL}),
d AS (SELECT step, status, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS s FROM log)
SELECT step, count(*) FILTER (WHERE status = 'OK') AS runs,
  sum(s) FILTER (WHERE status = 'OK') AS total_s, min(s) FILTER (WHERE status = 'OK') AS min_s,
  max(s) FILTER (WHERE status = 'OK') AS max_s, avg(s) FILTER (WHERE status = 'OK') AS mean_s,
  count(*) FILTER (WHERE status = 'ERROR') AS failures
FROM d GROUP BY step HAVING count(*) FILTER (WHERE status = 'OK') > 0
"""

TABLE_COUNTS_SQL = """
WITH c AS (
  SELECT 'staged_obs_who' AS table_name, (SELECT count(*) FROM staged_obs WHERE source = 'who') AS rows
  UNION ALL SELECT 'staged_obs_worldbank', (SELECT count(*) FROM staged_obs WHERE source = 'worldbank')
  UNION ALL SELECT 'staged_obs_sdmx', (SELECT count(*) FROM staged_obs WHERE source = 'sdmx')
  UNION ALL SELECT 'mart_rows', (SELECT count(*) FROM mart_rows)
  UNION ALL SELECT 'country_list', (SELECT count(*) FROM country_list))
SELECT table_name, rows FROM c UNION ALL SELECT 'total', sum(rows) FROM c
"""

COVERAGE_PROFILE_SQL = """
SELECT source, indicator, count(*) AS rows, count(DISTINCT country) AS countries, count(DISTINCT year) AS years,
       min(year) AS first_year, max(year) AS last_year
FROM staged_obs GROUP BY source, indicator
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'indicator' AS kind, indicator AS value FROM mart_rows WHERE indicator IS NOT NULL
UNION
SELECT DISTINCT 'country', country FROM mart_rows WHERE country IS NOT NULL
"""


# -- coverage of the marts ----------------------------------------------------


def coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country and listed measure of the long mart: observed year span and missing years.

    Rows are long-mart rows with a value that join the dimension; ``missing``
    counts the years inside ``first_year..last_year`` without a value.
    """
    from pyspark.sql import functions as F

    from panelyard.catalogs import wide_measures
    from panelyard.operators.pivot import join_dimension
    from panelyard.plans.marts import dimension_rows

    wh = Warehouse(spark, base_dir)
    measures = wide_measures(wh.catalog)
    joined = join_dimension(wh.table("mart_rows"), dimension_rows(wh.countries))
    listed = joined.where(F.col("indicator").isin(*measures) & F.col("value").isNotNull())
    agg = listed.groupBy("iso3", "indicator").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.countDistinct("year").alias("years"))
    return agg.select("iso3", "indicator", "first_year", "last_year", "years",
                      (F.col("last_year") - F.col("first_year") + 1 - F.col("years")).cast("long").alias("missing"))


def catalog_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per requested series of the catalog: how much of it reached staging."""
    from pyspark.sql import functions as F

    wh = Warehouse(spark, base_dir)
    requested = wh.catalog.select("source", "indicator").distinct()
    staged = wh.table("staged_obs").groupBy("source", "indicator").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.countDistinct("country").alias("countries"),
        F.max("year").alias("last_year"))
    j = requested.join(staged, ["source", "indicator"], "left")
    return j.select("source", "indicator", F.coalesce("staged_rows", F.lit(0)).cast("long").alias("staged_rows"),
                    F.coalesce("countries", F.lit(0)).cast("long").alias("countries"), "last_year",
                    (F.coalesce("staged_rows", F.lit(0)) > 0).alias("present"))


def wide_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: rows, distinct countries and years, first and last year of the wide mart."""
    from panelyard.catalogs import wide_measures
    from panelyard.plans.marts import dimension_rows, wide_mart
    from panelyard.plans.publish import profile

    wh = Warehouse(spark, base_dir)
    return profile(wide_mart(wh.table("mart_rows"), dimension_rows(wh.countries), wide_measures(wh.catalog)))


COVERAGE_GAPS_SQL = """
WITH dim AS (SELECT iso3, max(replace(upper(country_name), 'ẞ', 'SS')) AS country_name FROM country_list GROUP BY iso3),
listed AS (SELECT DISTINCT indicator FROM indicator_catalog WHERE wide_position IS NOT NULL)
SELECT d.iso3, m.indicator, min(m.year) AS first_year, max(m.year) AS last_year, count(DISTINCT m.year) AS years,
       CAST(max(m.year) - min(m.year) + 1 - count(DISTINCT m.year) AS BIGINT) AS missing
FROM mart_rows m JOIN dim d ON m.country = d.country_name
WHERE m.value IS NOT NULL AND m.indicator IN (SELECT indicator FROM listed)
GROUP BY d.iso3, m.indicator
"""

CATALOG_COVERAGE_SQL = """
WITH s AS (SELECT source, indicator, count(*) AS staged_rows, count(DISTINCT country) AS countries, max(year) AS last_year
           FROM staged_obs GROUP BY source, indicator)
SELECT r.source, r.indicator, coalesce(s.staged_rows, 0) AS staged_rows, coalesce(s.countries, 0) AS countries,
       s.last_year, coalesce(s.staged_rows, 0) > 0 AS present
FROM (SELECT DISTINCT source, indicator FROM indicator_catalog) r
LEFT JOIN s ON r.source = s.source AND r.indicator = s.indicator
"""

WIDE_PROFILE_SQL = """
WITH dim AS (SELECT iso3, max(replace(upper(country_name), 'ẞ', 'SS')) AS country_name FROM country_list GROUP BY iso3),
w AS (SELECT DISTINCT d.iso3, CAST(m.year AS INTEGER) AS year FROM mart_rows m JOIN dim d ON m.country = d.country_name)
SELECT count(*) AS rows, count(DISTINCT iso3) AS countries, count(DISTINCT year) AS years,
       min(year) AS first_year, max(year) AS last_year FROM w
"""

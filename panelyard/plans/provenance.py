"""Where the values of the long mart come from: its history, and what became of every landed row.

Both jobs follow the rules of ``plans.rebuild``: each fetch run of a source is
one batch, batches apply in the order of their first landing time, and of the
sources that hold a key the best one counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyard.catalogs import KEY, SOURCE_PRIORITY, YEAR_MIN
from panelyard.functions.numbers import as_value, as_year
from panelyard.functions.text import country_key, indicator_key
from panelyard.operators.joins import bounded_broadcast
from panelyard.operators.normalize import resolve_by_position, year_window
from panelyard.operators.priority import source_rank
from panelyard.operators.union import stack_by_name
from panelyard.plans.inputs import Warehouse
from panelyard.plans.rebuild import HEALTH_ACCOUNTS, LANDED, landed_observations, same_value
from panelyard.plans.refresh import SOURCES
from panelyard.plans.sql_text import number as _num, real as _real, strip as _strip, upper as _upper, year as _year


def _with_run_start(wh: Warehouse, source: str, rows: DataFrame) -> DataFrame:
    """``rows`` with ``started``, the first landing time of their run."""
    table, _, landed_at = LANDED[source]
    runs = wh.table(table).groupBy(F.col("run_id").alias("_run")).agg(F.min(landed_at).alias("started"))
    return rows.join(bounded_broadcast(runs), F.col("run_id").eqNullSafe(F.col("_run"))).drop("_run")


# -- history ------------------------------------------------------------------

def value_periods(batches: DataFrame, priority: tuple[str, ...] = SOURCE_PRIORITY) -> DataFrame:
    """The value and source that each key had over time.

    ``batches`` holds one row per key, ``source``, ``started`` and ``run_id``
    with the batch's ``value``. A batch replaces what its source held for the
    same keys; of batches that start together the last ``run_id`` counts. One
    row per key and unbroken period, ``valid_to`` null for the current one. A
    null value is a value like any other. All steps after the one exchange
    by key work within a key, whose rows are as many as its batches.
    """
    moments = batches.repartition(*KEY).groupBy(*KEY, "started").agg(*(
        F.max_by(F.when(F.col("source") == s, F.struct("value", "source")), F.when(F.col("source") == s, F.col("run_id"))).alias(s)
        for s in priority))
    time = Window.partitionBy(*KEY).orderBy("started")
    held = moments.select(*KEY, "started", F.coalesce(*(F.last(s, ignorenulls=True).over(time) for s in priority)).alias("now"))
    before = held.withColumn("before", F.lag("now").over(time))
    same = F.col("before.source").eqNullSafe(F.col("now.source")) & same_value(F.col("before.value"), F.col("now.value"))
    return before.where(F.col("before").isNull() | ~same).select(
        *KEY, F.col("started").alias("valid_from"), F.lead("started").over(time).alias("valid_to"), "now.value", "now.source")


def mart_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which value and source the long mart held for each key at any time, to reproduce an earlier report."""
    wh = Warehouse(spark, base_dir)
    batches = [_with_run_start(wh, s, year_window(landed_observations(wh, s), YEAR_MIN)).groupBy(*KEY, "started", "run_id").agg(
        F.avg("value").alias("value")).withColumn("source", F.lit(s)) for s in SOURCES]
    return value_periods(stack_by_name(batches))


# -- fates --------------------------------------------------------------------

def landed_rows(wh: Warehouse, source: str, year_min: int = YEAR_MIN) -> DataFrame:
    """Every landed row with its cleaned key, and in ``fate`` why it was lost before staging, or null.

    A catalog code has one name per source; were there more, the first by name is taken.
    """
    table, columns, _ = LANDED[source]
    extra = ["run_id"] + (["DATAFLOW", "candidate_rank"] if source == "sdmx" else [])
    rows = resolve_by_position(wh.table(table), columns, extra).withColumn("series", F.col("indicator").cast("string"))
    known = F.lit(True)
    if source != "sdmx":
        names = wh.catalog.where(F.col("source") == source).groupBy(F.col("source_code").alias("series")).agg(
            F.min("indicator").alias("_name"), F.lit(True).alias("_known"))
        rows = rows.join(bounded_broadcast(names), "series", "left").withColumn("indicator", F.col("_name"))
        known = F.col("_known").isNotNull()
    areas = wh.countries.groupBy(F.col("iso3").alias("code")).agg(F.min("country_name").alias("country"), F.lit(True).alias("_listed"))
    rows = rows.join(bounded_broadcast(areas), "code", "left")
    rows = rows.select(
        "series", *extra, country_key(F.col("country")).alias("country"), as_year(rows, "year").alias("year"),
        indicator_key(F.col("indicator")).alias("indicator"), as_value(rows, "value").isNotNull().alias("_valued"),
        known.alias("_known"), F.col("_listed"))
    usable = F.col("_valued") & F.col("country").isNotNull() & F.col("year").isNotNull() & F.col("indicator").isNotNull()
    rows = rows.withColumn("fate", F.when(~F.col("_known"), "unknown_series").when(F.col("_listed").isNull(), "unlisted_area")
                           .when(~usable, "unusable"))
    if source == "sdmx":
        accounts = F.col("fate").isNull() & F.col("DATAFLOW").eqNullSafe(HEALTH_ACCOUNTS)
        first = rows.where(accounts).groupBy(F.col("run_id").alias("_run"), F.col("indicator").alias("_name")).agg(
            F.min("candidate_rank").alias("_first"))
        rows = rows.join(bounded_broadcast(first), F.col("run_id").eqNullSafe(F.col("_run")) & (F.col("indicator") == F.col("_name")), "left")
        rows = rows.withColumn("fate", F.when(accounts & ~F.col("candidate_rank").eqNullSafe(F.col("_first")), "fallback").otherwise(F.col("fate"))).drop("_run")
    rows = rows.withColumn("fate", F.coalesce("fate", F.when(F.col("year") < year_min, "too_early")))
    return _with_run_start(wh, source, rows).select(F.lit(source).alias("source"), "series", "fate", *KEY, "started", "run_id")


def row_fates(rows: DataFrame) -> DataFrame:
    """Landed rows counted by ``source``, ``series`` and final fate.

    Rows are counted per key and run before they are compared, so a key meets
    as many rows as it has batches, however often it landed. Lost rows have no
    part in the comparison: they are counted without their keys, and spread by series.
    """
    lost = F.col("fate").isNotNull()
    counted = rows.groupBy(
        "source", "series", "fate", *(F.when(~lost, F.col(c)).alias(c) for c in KEY),
        F.when(~lost, F.struct("started", "run_id")).alias("batch"), F.when(lost, F.xxhash64("series")).alias("_spread"),
    ).agg(F.count("*").alias("n"))
    key = [*KEY, "_spread"]
    last = F.max("batch").over(Window.partitionBy(*key, "source"))
    best = F.min(source_rank(F.col("source"))).over(Window.partitionBy(*key))
    final = counted.withColumn("last", last).withColumn("best", best).withColumn("fate", F.coalesce(
        "fate", F.when(F.col("batch") < F.col("last"), "superseded").when(source_rank(F.col("source")) > F.col("best"), "outranked"),
        F.lit("used")))
    return final.groupBy("source", "series", "fate").agg(F.sum("n").alias("rows"))


def landed_row_fates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many landed rows of each series count in the long mart, and why the others were lost on the way."""
    wh = Warehouse(spark, base_dir)
    return row_fates(stack_by_name([landed_rows(wh, s) for s in SOURCES]))


# -- reference SQL (DuckDB dialect) over the same tables ----------------------

def _landed_sql(source: str, value: str, series_named: bool) -> str:
    table, c, at = LANDED[source]
    name = f"(SELECT min(indicator) FROM indicator_catalog WHERE source = '{source}' AND source_code = t.{c['indicator']})" if series_named else f"t.{c['indicator']}"
    flow = "DATAFLOW = 'HX.SHA'" if source == "sdmx" else "false"
    rank = "candidate_rank" if source == "sdmx" else "0"
    return f"""
SELECT '{source}' AS source, t.{c['indicator']} AS series, {str(series_named).lower()} AND {name} IS NULL AS unknown,
  {_strip(name)} AS indicator, (SELECT min({_upper(_strip('country_name'))}) FROM country_list WHERE iso3 = t.{c['code']}) AS country,
  {_year('t.' + c['year'])} AS year, {value} AS value, coalesce({flow}, false) AS accounts, {rank} AS candidate,
  run_id, min({at}) OVER (PARTITION BY run_id) AS started FROM {table} t"""


_LANDED_SQL = f"""landed AS ({_landed_sql('who', _real('NumericValue'), True)} UNION ALL
  {_landed_sql('worldbank', _real('value'), True)} UNION ALL {_landed_sql('sdmx', _num('OBS_VALUE'), False)}),
judged AS (SELECT *, CASE WHEN unknown THEN 'unknown_series' WHEN country IS NULL THEN 'unlisted_area'
  WHEN indicator IS NULL OR year IS NULL OR value IS NULL THEN 'unusable' END AS early FROM landed),
chosen AS (SELECT *, CASE WHEN early IS NOT NULL THEN early
  WHEN accounts AND candidate > min(CASE WHEN accounts AND early IS NULL THEN candidate END) OVER (PARTITION BY source, run_id, indicator) THEN 'fallback'
  WHEN year < 1990 THEN 'too_early' END AS lost, CASE source WHEN 'sdmx' THEN 1 WHEN 'worldbank' THEN 2 ELSE 3 END AS place FROM judged),
batches AS (SELECT source, place, country, year, indicator, started, run_id, avg(value) AS value FROM chosen WHERE lost IS NULL GROUP BY ALL)"""

LANDED_ROW_FATES_SQL = f"""
WITH {_LANDED_SQL},
newest AS (SELECT source, country, year, indicator, max((started, run_id)) AS batch FROM batches GROUP BY ALL),
foremost AS (SELECT country, year, indicator, min(place) AS place FROM batches GROUP BY ALL)
SELECT c.source, c.series, CASE WHEN lost IS NOT NULL THEN lost WHEN (c.started, c.run_id) < n.batch THEN 'superseded'
  WHEN c.place > l.place THEN 'outranked' ELSE 'used' END AS fate, count(*) AS rows
FROM chosen c LEFT JOIN newest n USING (source, country, year, indicator) LEFT JOIN foremost l USING (country, year, indicator) GROUP BY ALL
"""

MART_HISTORY_SQL = f"""
WITH {_LANDED_SQL},
held AS (SELECT m.*, first(b.value ORDER BY b.place, b.started DESC, b.run_id DESC) AS value,
    first(b.source ORDER BY b.place, b.started DESC, b.run_id DESC) AS source
  FROM (SELECT DISTINCT country, year, indicator, started FROM batches) m
  JOIN batches b ON b.country = m.country AND b.year = m.year AND b.indicator = m.indicator AND b.started <= m.started GROUP BY ALL),
turns AS (SELECT *, lag(source) OVER w AS old_source, lag(value) OVER w AS old FROM held WINDOW w AS (PARTITION BY country, year, indicator ORDER BY started))
SELECT country, year, indicator, started AS valid_from,
  lead(started) OVER (PARTITION BY country, year, indicator ORDER BY started) AS valid_to, value, source
FROM turns WHERE old_source IS DISTINCT FROM source
  OR (old IS DISTINCT FROM value AND NOT coalesce(abs(old - value) <= 1e-9 * greatest(abs(old), abs(value)), false))
"""

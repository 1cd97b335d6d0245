"""Jobs that start from the landed extracts, or ask what a refresh would change.

``Rebuild`` is a refresh whose extract steps read the landed tables instead of
stored responses, and which knows no earlier staging or mart rows. It serves
to restore the marts after the stored tables are lost.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyard.catalogs import KEY, SOURCE_PRIORITY, YEAR_MIN
from panelyard.operators.joins import allow_list, bounded_broadcast
from panelyard.operators.normalize import (
    clean_observations, normalize_sdmx, normalize_who, normalize_worldbank, resolve_by_position, year_window,
)
from panelyard.operators.upsert import latest_batch_mean
from panelyard.plans import ingest
from panelyard.plans.audit import RunLog
from panelyard.plans.inputs import Warehouse
from panelyard.plans.marts import BUILD_WIDE_MART_SQL
from panelyard.plans.refresh import EXTRACT_COLUMNS, SOURCES, Refresh
from panelyard.plans.sql_text import number as _num, real as _real, strip as _strip, upper as _upper, year as _year
from panelyard.plans.store import SnapshotStore
from panelyard.schemas import LONG_MART, STAGED_OBS, STAGING
from panelyard.session import fresh_dir, utc_now
from panelyard.sources import sdmx, who, worldbank

#: Landed table, its columns and its landing time, per source.
LANDED = {
    "who": ("gho_facts", {"code": "SpatialDim", "year": "TimeDim", "indicator": "IndicatorCode", "value": "NumericValue"}, "loaded_at"),
    "worldbank": ("wdi_records", {"code": "countryiso3code", "year": "date", "indicator": "indicator_id", "value": "value"}, "fetched_at"),
    "sdmx": ("sdmx_rows", {"code": "LOCATION", "year": "TIME_PERIOD", "indicator": "INDICATOR", "value": "OBS_VALUE"}, "fetched_at"),
}
#: The SDMX dataflow that is requested by fallback candidates.
HEALTH_ACCOUNTS = "HX.SHA"


def landed_observations(wh: Warehouse, source: str) -> DataFrame:
    """Complete observations of listed countries with their ``run_id``.

    WHO and World Bank codes take the catalog's indicator name. Of the health
    accounts, each run and indicator keeps its first candidate that has rows.
    """
    table, columns, _ = LANDED[source]
    extra = ["run_id"] + (["DATAFLOW", "candidate_rank"] if source == "sdmx" else [])
    rows = resolve_by_position(wh.table(table), columns, extra)
    if source != "sdmx":
        names = wh.catalog.where(F.col("source") == source).select(F.col("source_code").alias("indicator"), F.col("indicator").alias("name"))
        rows = rows.join(bounded_broadcast(names), "indicator").drop("indicator").withColumnRenamed("name", "indicator")
    rows = clean_observations(allow_list(rows, "code", wh.countries, name_col="country"), extra=extra)
    if source == "sdmx":
        accounts = F.col("DATAFLOW").eqNullSafe(HEALTH_ACCOUNTS)
        first = rows.where(accounts).groupBy(F.col("run_id").alias("_run"), F.col("indicator").alias("_name")).agg(
            F.min("candidate_rank").alias("_first"))
        rows = rows.join(bounded_broadcast(first), F.col("run_id").eqNullSafe(F.col("_run")) & (F.col("indicator") == F.col("_name")), "left")
        rows = rows.where(~accounts | F.col("candidate_rank").eqNullSafe(F.col("_first")))
    return rows.select(*EXTRACT_COLUMNS)


class Rebuild(Refresh):
    """A refresh from the landed extracts, without earlier state."""

    def extract(self, source: str) -> DataFrame:
        return self._write(f"extract_{source}", landed_observations(self.wh, source))

    def _rows_in(self, step: str) -> int | None:
        kind, _, source = step.partition("_")
        return int(self.wh.table(LANDED[source][0]).count()) if kind == "extract" else super()._rows_in(step)

    def transform(self, source: str) -> DataFrame:
        table, _, landed_at = LANDED[source]
        runs = self.wh.table(table).groupBy(F.col("run_id").alias("_run")).agg(F.min(landed_at).alias("run_started_at"))
        rows = year_window(self._output(f"extract_{source}"), self.opt.year_min)
        ordered = rows.join(bounded_broadcast(runs), F.col("run_id").eqNullSafe(F.col("_run")))
        return self._write(f"transform_{source}", latest_batch_mean(ordered, order=["run_started_at", "run_id"]))


STAGING_STEPS = tuple(f"{kind}_{s}" for s in SOURCES for kind in ("extract", "transform", "load"))


def _rebuilt(spark: SparkSession, base_dir: str, *more: str) -> SnapshotStore:
    root = fresh_dir(spark, "rebuild")
    store = SnapshotStore(spark, root)
    lost = {"staged_obs": spark.createDataFrame([], STAGED_OBS), "mart_rows": spark.createDataFrame([], LONG_MART)}
    Rebuild(spark, Warehouse(spark, base_dir, lost), store, RunLog(spark, root)).run_only(STAGING_STEPS + more)
    return store


def rebuilt_long_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The long mart rebuilt from the landed extracts alone."""
    return _rebuilt(spark, base_dir, "integration_long").read("long_mart")


def mart_rebuild_from_landed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide mart rebuilt from the landed extracts alone, as after losing the stored tables."""
    store = _rebuilt(spark, base_dir, "integration_dim_country", "integration_long", "integration_wide_sql")
    return store.read("wide_mart").orderBy("iso3", "year")


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def national_spend(wide: DataFrame, population: str, per_person: str) -> DataFrame:
    """Total spending per country and year, and its change since the latest earlier year that is known."""
    known = wide.select("iso3", "country_name", "year", (_finite(F.col(population)) * _finite(F.col(per_person))).alias("spend_usd_ppp"))
    years = Window.partitionBy("iso3").orderBy("year")
    return known.where("spend_usd_ppp is not null").select(
        "*", F.lag("year").over(years).alias("previous_year"),
        (F.col("spend_usd_ppp") - F.lag("spend_usd_ppp").over(years)).alias("change_usd_ppp"))


def national_pharma_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's total pharmaceutical spending per year, from the rebuilt wide mart."""
    return national_spend(mart_rebuild_from_landed(spark, base_dir), "population_count", "pharma_spend_per_person_usd_ppp")


def convergence(staged: DataFrame, sources: tuple[str, ...] = SOURCE_PRIORITY) -> DataFrame:
    """Per indicator, pair of sources and year: mean gaps over the countries that both sources cover."""
    values = staged.withColumn("value", _finite(F.col("value"))).groupBy(*KEY).agg(
        *(F.max(F.when(F.col("source") == s, F.col("value"))).alias(s) for s in sources))
    pairs = F.array(*(F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b"), (F.col(a) - F.col(b)).alias("gap"))
                      for a, b in combinations(sorted(sources), 2)))
    return values.select("indicator", "year", F.inline(pairs)).where("gap is not null").groupBy(
        "indicator", "source_a", "source_b", "year").agg(
        F.count("*").alias("countries"), F.avg("gap").alias("mean_gap"), F.avg(F.abs("gap")).alias("mean_abs_gap"))


def source_convergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the sources of a shared indicator grow closer together, year by year."""
    store = _rebuilt(spark, base_dir)
    staged = [store.read(f"staging_{s}", STAGING).withColumn("source", F.lit(s)) for s in SOURCES]
    return convergence(staged[0].union(staged[1]).union(staged[2]))


def same_value(a: Column, b: Column) -> Column:
    """Whether two values are equal, both null, or apart by rounding only."""
    return a.eqNullSafe(b) | F.coalesce(_finite(F.abs(a - b)) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)), F.lit(False))


def mart_changes(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Keys of ``refreshed`` that ``stored`` lacks, or whose value (beyond rounding) or source differs."""
    old = stored.select(*KEY, F.col("value").alias("old_value"), F.col("source").alias("old_source"), F.lit(True).alias("_had"))
    new = refreshed.select(*KEY, F.col("value").alias("new_value"), F.col("source").alias("new_source"))
    same = same_value(F.col("old_value"), F.col("new_value"))
    change = (F.when(F.col("_had").isNull(), "inserted").when(~same, "revised")
              .when(~F.col("old_source").eqNullSafe(F.col("new_source")), "source_changed"))
    return new.join(old, list(KEY), "left").withColumn("change", change).where("change is not null").select(
        *KEY, "change", "old_value", "new_value", "old_source", "new_source")


def refresh_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a refresh from the stored responses would insert or revise in the stored long mart."""
    root = fresh_dir(spark, "refresh-changes")
    store, wh = SnapshotStore(spark, root), Warehouse(spark, base_dir)
    Refresh(spark, wh, store, RunLog(spark, root)).run_only(STAGING_STEPS + ("integration_long",))
    return mart_changes(wh.table("mart_rows"), store.read("long_mart"))


def source_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source, fetch run and series: how many years the latest observation trails the fetch year."""
    wh = Warehouse(spark, base_dir)
    p, c = wh.responses("source is not null"), wh.countries
    cubes = sdmx.materialized_rows(p, c)
    decoded = {"who": [who.decode_who(p.where(F.col("source") == "who"), c)], "worldbank": [worldbank.decode_worldbank(p, c)],
               "sdmx": [decode(p, c, cubes) for decode in (sdmx.decode_health_accounts, sdmx.decode_body_weight, sdmx.decode_tax_rate)]}
    series = p.select("source", "run_id", "indicator", F.lit(None).cast("int").alias("year"))
    for source, parts in decoded.items():
        for rows in parts:
            series = series.union(rows.select(F.lit(source), "run_id", "indicator", "year"))
    latest = series.where("indicator is not null").groupBy("source", "run_id", "indicator").agg(F.max("year").alias("latest_year"))
    fetched = F.to_utc_timestamp("fetched_at", F.current_timezone())
    runs = p.groupBy(F.col("source").alias("_source"), F.col("run_id").alias("_run")).agg(F.year(F.min(fetched)).alias("fetch_year"))
    return latest.join(bounded_broadcast(runs), F.col("source").eqNullSafe(F.col("_source")) & F.col("run_id").eqNullSafe(F.col("_run"))).select(
        "source", "run_id", "indicator", "fetch_year", "latest_year", (F.col("fetch_year") - F.col("latest_year")).alias("lag_years"))


def audited_landed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed extracts taken into staging by audited steps; returns the steps with their row counts."""
    wh, root = Warehouse(spark, base_dir), fresh_dir(spark, "audited-ingest")
    store, log, now = SnapshotStore(spark, root), RunLog(spark, root), utc_now()
    for source, clean in (("who", normalize_who), ("worldbank", normalize_worldbank), ("sdmx", normalize_sdmx)):
        def load(batch: DataFrame, source: str = source) -> DataFrame:
            return ingest.load_staging(store, source, wh.staged(source), batch, now)

        table = wh.table(LANDED[source][0])
        ingest.audited_ingest(log, source, lambda table=table: table, clean, load, store, YEAR_MIN, stored=True)
    return log.latest().select("step", "status", "rows_in", "rows_out", "error_msg")


# -- reference SQL (DuckDB dialect) over the same tables ----------------------

def _staged_sql(source: str, rows: str, runs: str, at: str) -> str:
    return f"""
SELECT country, year, indicator, last(value ORDER BY started, run_id) AS value, '{source}' AS source FROM (
  SELECT country, year, indicator, r.run_id, started, avg(value) AS value
  FROM ({rows}) o JOIN (SELECT run_id, min({at}) AS started FROM {runs} GROUP BY run_id) r USING (run_id)
  WHERE year >= 1990 GROUP BY ALL) b GROUP BY ALL"""


def _rows_sql(table: str, code: str, year: str, indicator: str, value: str, more: str = "", join: str = "") -> str:
    return f"""
    SELECT * FROM (SELECT {_upper('country_name')} AS country, {_year(year)} AS year, {_strip(indicator)} AS indicator,
      {value} AS value, run_id{more} FROM {table} t JOIN country_list l ON t.{code} = l.iso3 {join}) x
    WHERE country IS NOT NULL AND year IS NOT NULL AND indicator IS NOT NULL AND value IS NOT NULL"""


_SDMX_ROWS_SQL = f"""
  SELECT country, year, indicator, value, run_id FROM (SELECT *, min(CASE WHEN flow = 'HX.SHA' THEN candidate_rank END)
    OVER (PARTITION BY run_id, indicator) AS first_rank FROM (
    {_rows_sql('sdmx_rows', 'LOCATION', 'TIME_PERIOD', 'INDICATOR', _num('OBS_VALUE'), ', DATAFLOW AS flow, candidate_rank')}) s) f
  WHERE flow IS DISTINCT FROM 'HX.SHA' OR candidate_rank IS NOT DISTINCT FROM first_rank"""

REBUILT_STAGING_SQL = " UNION ALL ".join((
    _staged_sql("who", _rows_sql("gho_facts", "SpatialDim", "TimeDim", "c.indicator", _real("NumericValue"), join=(
        "JOIN indicator_catalog c ON c.source = 'who' AND c.source_code = t.IndicatorCode")), "gho_facts", "loaded_at"),
    _staged_sql("worldbank", _rows_sql("wdi_records", "countryiso3code", "date", "c.indicator", _real("value"), join=(
        "JOIN indicator_catalog c ON c.source = 'worldbank' AND c.source_code = t.indicator_id")), "wdi_records", "fetched_at"),
    _staged_sql("sdmx", _SDMX_ROWS_SQL, "sdmx_rows", "fetched_at")))

SOURCE_CONVERGENCE_SQL = f"""
WITH s AS ({REBUILT_STAGING_SQL})
SELECT a.indicator, a.source AS source_a, b.source AS source_b, a.year, count(*) AS countries,
       avg(a.value - b.value) AS mean_gap, avg(abs(a.value - b.value)) AS mean_abs_gap
FROM s a JOIN s b ON a.country = b.country AND a.year = b.year AND a.indicator = b.indicator AND a.source < b.source
WHERE isfinite(a.value) AND isfinite(b.value) GROUP BY ALL
"""

REBUILT_LONG_SQL = f"""SELECT country, year, indicator, first(value ORDER BY place) AS value
  FROM (SELECT *, CASE source WHEN 'sdmx' THEN 1 WHEN 'worldbank' THEN 2 ELSE 3 END AS place FROM ({REBUILT_STAGING_SQL}) s) r
  GROUP BY country, year, indicator"""

MART_REBUILD_SQL = f"WITH mart_rows AS ({REBUILT_LONG_SQL}) {BUILD_WIDE_MART_SQL}"

NATIONAL_PHARMA_SPEND_SQL = f"""
WITH best AS ({REBUILT_LONG_SQL}),
spend AS (SELECT l.iso3, p.country AS country_name, p.year, p.value * q.value AS spend_usd_ppp
          FROM best p JOIN best q ON p.country = q.country AND p.year = q.year JOIN country_list l ON {_upper('l.country_name')} = p.country
          WHERE p.indicator = 'population_count' AND q.indicator = 'pharma_spend_per_person_usd_ppp'
            AND isfinite(p.value) AND isfinite(q.value))
SELECT *, lag(year) OVER w AS previous_year, spend_usd_ppp - lag(spend_usd_ppp) OVER w AS change_usd_ppp
FROM spend WINDOW w AS (PARTITION BY iso3 ORDER BY year)
"""

"""Country dimension, long mart and wide mart.

* Dimension: ``(iso3, upper(country_name))`` upserted on ``iso3``; renamed
  countries are overwritten, removed ones stay.
* Long mart: the staging tables stacked with their source, keys non-null
  and at or above the year floor, one row per key from the best source, then
  upserted into the stored mart (nothing deleted, even below a raised floor).
* Wide mart: long rows joined to the dimension on the upper-case name, then
  one row per ``iso3, country_name, year`` with the maximum value of each
  listed measure; replaced whole on every build.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.catalogs import KEY, SOURCE_PRIORITY, YEAR_MIN, wide_measures
from panelyard.operators.joins import dimension_from_countries
from panelyard.operators.normalize import year_window
from panelyard.operators.pivot import completeness, join_dimension, wide_by_conditional_max, wide_by_pivot
from panelyard.operators.priority import pick_by_priority
from panelyard.operators.upsert import keyed_upsert, with_load_ts
from panelyard.plans.inputs import Warehouse
from panelyard.plans.store import SnapshotStore
from panelyard.schemas import LONG_MART
from panelyard.session import utc_now
from panelyard.plans.sql_text import upper as _upper

LONG_COLUMNS = [f.name for f in LONG_MART.fields]


# -- dimension ------------------------------------------------------------------

def dimension_rows(countries: DataFrame) -> DataFrame:
    """One row per iso3 of the list: ``iso3, upper(country_name)``."""
    dim = dimension_from_countries(countries).where(F.col("iso3").isNotNull())
    return dim.groupBy("iso3").agg(F.max("country_name").alias("country_name"))


def upsert_dimension(stored: DataFrame | None, countries: DataFrame) -> DataFrame:
    """Listed codes inserted or renamed; stored codes missing from the list remain."""
    return keyed_upsert(stored, dimension_rows(countries), ["iso3"])


def build_country_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The country dimension built from the country list, as an audited step writing a snapshot."""
    from panelyard.plans import refresh

    return refresh.run_steps(spark, base_dir, "dimension", ("integration_dim_country",)).read("dim_country")


# -- long mart ------------------------------------------------------------------

def choose_sources(staged: DataFrame, year_min: int | None = YEAR_MIN,
                   priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """One row per key: value and source of the best-ranked source (value may be null)."""
    cand = year_window(staged.dropna(subset=list(KEY)), year_min)
    return pick_by_priority(cand, KEY, ("value", "source"), priority)


def long_batch(staged: DataFrame, year_min: int | None = YEAR_MIN, load_ts: datetime | None = None,
               priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """The chosen rows as a batch for the long mart, with one load timestamp."""
    return with_load_ts(choose_sources(staged, year_min, priority), load_ts or utc_now()).select(*LONG_COLUMNS)


def merge_long_mart(stored: DataFrame | None, staged: DataFrame, year_min: int | None = YEAR_MIN,
                    load_ts: datetime | None = None, priority: Sequence[str] = SOURCE_PRIORITY) -> DataFrame:
    """Chosen keys insert or overwrite value, source and load_ts; other stored rows stay."""
    batch = long_batch(staged, year_min, load_ts, priority)
    if stored is not None:
        stored = stored.select(*LONG_COLUMNS)
    return keyed_upsert(stored, batch, list(KEY))


def load_long_mart(store: SnapshotStore, stored: DataFrame | None, batch: DataFrame, tag: str | None = None) -> DataFrame:
    """Upsert a stored batch into the long mart, rewriting only the years that the batch holds.

    ``stored`` are the rows to start from where ``store`` has no long mart yet.
    """
    start = None if stored is None else stored.select(*LONG_COLUMNS)
    return store.upsert("long_mart", start, batch, F.col("year"), list(KEY), required=["source"], tag=tag)


def build_long_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored staging rows merged into the stored long mart, as an audited step writing a snapshot.

    The stored staging table holds every source, so sources beyond the
    three services rank after them by name.
    """
    from panelyard.plans import refresh

    options = refresh.RefreshOptions(staged=Warehouse(spark, base_dir).table("staged_obs"))
    return refresh.run_steps(spark, base_dir, "long_mart", ("integration_long",), options).read("long_mart")


def long_mart_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The source-priority choice over the staged rows upserted into the stored long mart."""
    return build_long_mart(spark, base_dir)


# -- wide mart ------------------------------------------------------------------

def wide_mart(long: DataFrame, dimension: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Conditional-maximum wide table, ordered by ``iso3, year``."""
    return wide_by_conditional_max(join_dimension(long, dimension), measures).orderBy("iso3", "year")


def wide_mart_pivot(long: DataFrame, dimension: DataFrame, measures: Sequence[str]) -> DataFrame:
    """The same table through Spark's ``pivot`` over the fixed measure list."""
    return wide_by_pivot(join_dimension(long, dimension), measures).orderBy("iso3", "year")


def _wide_inputs(spark: SparkSession, base_dir: str):
    wh = Warehouse(spark, base_dir)
    return wh.table("mart_rows"), dimension_rows(wh.countries), wide_measures(wh.catalog)


def build_wide_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide mart of the stored long mart, replaced whole as an audited step, read back in order."""
    from panelyard.plans import refresh

    store = refresh.run_steps(spark, base_dir, "wide_mart", ("integration_wide_sql",))
    return store.read("wide_mart").orderBy("iso3", "year")


def wide_pivot_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide mart built with ``pivot`` over the listed indicators."""
    long, dim, measures = _wide_inputs(spark, base_dir)
    return wide_mart_pivot(long, dim, measures)


def wide_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the listed measures each country and year has."""
    long, dim, measures = _wide_inputs(spark, base_dir)
    return completeness(wide_by_conditional_max(join_dimension(long, dim), measures), measures)


# -- reference SQL (DuckDB dialect) over the same tables ----------------------


# The twelve measures the stored indicator catalog lists, in wide_position order.
CATALOG_WIDE_MEASURES = (
    "population_count", "life_expectancy", "diabetes_agestd", "gdp_per_person_usd",
    "current_health_spend_gdp", "health_spend_per_person_usd", "pharma_spend_total",
    "pharma_spend_per_person_usd_ppp", "hospital_spend_total", "prevention_spend_total",
    "adult_obesity", "adult_overweight",
)

BUILD_COUNTRY_DIMENSION_SQL = f"""
SELECT iso3, max({_upper('country_name')}) AS country_name FROM country_list WHERE iso3 IS NOT NULL GROUP BY iso3
"""

_MEASURE_COLUMNS = ",\n  ".join(f"max(m.value) FILTER (WHERE m.indicator = '{x}') AS {x}" for x in CATALOG_WIDE_MEASURES)

BUILD_WIDE_MART_SQL = f"""
SELECT d.iso3, d.country_name, CAST(m.year AS INTEGER) AS year,
  {_MEASURE_COLUMNS}
FROM mart_rows m JOIN ({BUILD_COUNTRY_DIMENSION_SQL}) d ON m.country = d.country_name
GROUP BY d.iso3, d.country_name, m.year
ORDER BY d.iso3, year
"""

WIDE_PIVOT_VALUES_SQL = BUILD_WIDE_MART_SQL

WIDE_COMPLETENESS_SQL = f"""
SELECT iso3, year, CAST({' + '.join(f'(CASE WHEN {x} IS NOT NULL THEN 1 ELSE 0 END)' for x in CATALOG_WIDE_MEASURES)} AS INTEGER) AS filled
FROM ({BUILD_WIDE_MART_SQL}) w
"""

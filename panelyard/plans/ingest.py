"""Ingest of stored responses into the three staging tables.

Per source: decode the stored responses, clean the keys and numbers, drop
rows below the year floor, treat each fetch run as one batch averaged per
key, apply the batches in run order (earliest fetch time, then run id) so
that a key takes the mean of the last run holding it, and upsert the result
into the stored staging rows as a new snapshot. Written keys get one load
timestamp; keys in no batch keep their stored value and ``load_ts``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.catalogs import KEY, YEAR_MIN
from panelyard.functions.text import country_key, indicator_key
from panelyard.operators.normalize import year_window
from panelyard.operators.union import stack_by_name
from panelyard.operators.upsert import keyed_upsert, latest_batch_mean, with_load_ts
from panelyard.plans.store import SnapshotStore
from panelyard.schemas import STAGING
from panelyard.session import utc_now
from panelyard.sources.payloads import attach_run_order, request_name
from panelyard.sources.sdmx import decode_body_weight, decode_health_accounts, decode_tax_rate, materialized_rows
from panelyard.sources.who import decode_who
from panelyard.sources.worldbank import decode_worldbank

STAGING_KEY = list(KEY)


def _clean(rows: DataFrame, *, keep_null_values: bool, year_min: int | None, extra: tuple[str, ...] = ()) -> DataFrame:
    out = rows.select(
        country_key(F.col("country")).alias("country"), F.col("year").cast("int").alias("year"),
        indicator_key(F.col("indicator")).alias("indicator"), F.col("value").cast("double").alias("value"),
        "run_id", *extra,
    )
    subset = STAGING_KEY + ([] if keep_null_values else ["value"])
    return year_window(out.dropna(subset=subset), year_min)


def _requested(rows: DataFrame, dataset: str | None = None) -> DataFrame:
    return rows.withColumn("request", request_name(F.lit(dataset).cast("string"), F.col("indicator")))


def who_observations(payloads: DataFrame, countries: DataFrame, year_min: int | None = YEAR_MIN) -> DataFrame:
    """Cleaned WHO rows with their ``run_id`` and ``request``, before batching."""
    rows = decode_who(payloads.where(F.col("source") == "who"), countries)
    return _clean(_requested(rows), keep_null_values=False, year_min=year_min, extra=("request",))


def worldbank_observations(payloads: DataFrame, countries: DataFrame, year_min: int | None = YEAR_MIN) -> DataFrame:
    """Cleaned World Bank rows of read pages with their ``run_id`` and ``request``."""
    rows = decode_worldbank(payloads, countries)
    return _clean(_requested(rows), keep_null_values=False, year_min=year_min, extra=("request",))


def sdmx_observations(payloads: DataFrame, countries: DataFrame, year_min: int | None = YEAR_MIN) -> DataFrame:
    """Health-account, body-weight and tax-rate rows stacked by name; null values kept."""
    cols = ["run_id", "country", "year", "indicator", "value", "request"]
    rows = materialized_rows(payloads, countries)
    stacked = stack_by_name([
        _requested(decode_health_accounts(payloads, countries, rows)).select(*cols),
        _requested(decode_body_weight(payloads, countries, rows), "body_weight").select(*cols),
        _requested(decode_tax_rate(payloads, countries, rows), "ptr").select(*cols),
    ])
    return _clean(stacked, keep_null_values=True, year_min=year_min, extra=("request",))


def run_responses(payloads: DataFrame, source: str) -> DataFrame:
    """The responses whose fetch times order a source's runs; for WHO only successful ones count."""
    own = payloads.where(F.col("source") == F.lit(source))
    return own.where(F.col("status") == 200) if source == "who" else own


def batch_result(obs: DataFrame, payloads: DataFrame, source: str) -> DataFrame:
    """Keys with the mean of the last run holding them (runs ordered by first fetch, then id)."""
    runs = run_responses(payloads, source).select("run_id", "fetched_at")
    ordered = attach_run_order(obs, runs)
    return latest_batch_mean(ordered, order=["run_started_at", "run_id"])


def upsert_staging(stored: DataFrame | None, latest: DataFrame, load_ts: datetime,
                   materialized_batch: bool = False) -> DataFrame:
    """Stored rows outside the batch plus the batch rows with ``load_ts``."""
    batch = with_load_ts(latest, load_ts).select(*[f.name for f in STAGING.fields])
    return keyed_upsert(stored, batch, STAGING_KEY, broadcast_batch_keys=materialized_batch)


OBSERVATIONS = {"who": who_observations, "worldbank": worldbank_observations, "sdmx": sdmx_observations}


def ingest_source(source: str, payloads: DataFrame, countries: DataFrame, stored: DataFrame | None,
                  year_min: int | None = YEAR_MIN, load_ts: datetime | None = None) -> DataFrame:
    """The merged staging table of one source (not yet written)."""
    obs = OBSERVATIONS[source](payloads, countries, year_min)
    latest = batch_result(obs, payloads, source)
    return upsert_staging(stored, latest, load_ts or utc_now())


def load_staging(store: SnapshotStore, source: str, stored: DataFrame | None, latest: DataFrame, load_ts: datetime,
                 tag: str | None = None) -> DataFrame:
    """Upsert a stored batch into a source's staging table, rewriting only the years that the batch holds.

    ``stored`` are the rows to start from where ``store`` has no such table yet.
    The new rows are checked for a unique non-null key before they count.
    """
    batch = with_load_ts(latest, load_ts).select(*[f.name for f in STAGING.fields])
    return store.upsert(f"staging_{source}", stored, batch, F.col("year"), STAGING_KEY, tag=tag)


def _ingest_job(spark: SparkSession, base_dir: str, source: str) -> DataFrame:
    """Extract, transform and load of one source as audited steps; returns the staging snapshot."""
    from panelyard.plans import refresh

    steps = (f"extract_{source}", f"transform_{source}", f"load_{source}")
    store = refresh.run_steps(spark, base_dir, f"ingest_{source}", steps)
    return store.read(f"staging_{source}", STAGING)


def ingest_who_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """WHO staging after ingesting the stored WHO responses of ``base_dir``."""
    return _ingest_job(spark, base_dir, "who")


def ingest_worldbank_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """World Bank staging after ingesting the stored paged responses."""
    return _ingest_job(spark, base_dir, "worldbank")


def ingest_sdmx_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """SDMX staging after ingesting health-account, body-weight and tax-rate cubes."""
    return _ingest_job(spark, base_dir, "sdmx")


def audited_ingest(run_log, prefix: str, extract, transform, load, store: SnapshotStore,
                   year_min: int | None = YEAR_MIN, stored: bool = False):
    """Run any extract, transform and load callables as three audited steps.

    ``extract()`` returns a DataFrame; ``transform(df)`` returns the cleaned
    observations, to which the year floor is applied; ``load(df)`` writes
    them and returns what it wrote. The extract is written to ``store`` before
    anything reads it, so a fetching one runs once; ``stored`` says that it
    is a stored table already. Each step records a start and an end event.
    """
    with run_log.step(f"extract_{prefix}") as h:
        extracted = extract() if stored else store.write(f"extract_{prefix}", extract())
        h.rows_out = int(extracted.count())
    with run_log.step(f"transform_{prefix}", rows_in=h.rows_out) as t:
        batch = store.write(f"transform_{prefix}", year_window(transform(extracted), year_min))
        t.rows_out = int(batch.count())
    with run_log.step(f"load_{prefix}", rows_in=t.rows_out) as step:
        result = load(batch)
        step.rows_out = t.rows_out
    return result


def batch_history(payloads: DataFrame, countries: DataFrame, year_min: int | None = YEAR_MIN) -> DataFrame:
    """Every fetch run's batch mean per staging key, with the run that the ingest applies last.

    One row per source, key and run: rows, the batch mean, the run's earliest
    fetch time and ``wins`` for the run whose mean the staging table takes.
    Rows are per key and run after aggregation, so the ranking window holds
    one row per run of a key.
    """
    from pyspark.sql import Window

    parts = []
    for source in ("who", "worldbank", "sdmx"):
        obs = OBSERVATIONS[source](payloads, countries, year_min)
        runs = run_responses(payloads, source).select("run_id", "fetched_at")
        ordered = attach_run_order(obs, runs)
        per_run = ordered.groupBy(*KEY, "run_id", "run_started_at").agg(
            F.count(F.lit(1)).alias("rows"), F.avg("value").alias("value"))
        parts.append(per_run.withColumn("source", F.lit(source)))
    history = stack_by_name(parts)
    w = Window.partitionBy("source", *KEY).orderBy(F.col("run_started_at").desc(), F.col("run_id").desc())
    return history.withColumn("wins", F.row_number().over(w) == 1).select(
        "source", *KEY, "run_id", "run_started_at", "rows", "value", "wins")


def staging_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staging key, every batch value and run that touched it, and the run that won."""
    from panelyard.plans.inputs import Warehouse

    wh = Warehouse(spark, base_dir)
    return batch_history(wh.responses("source in ('who', 'worldbank', 'sdmx')"), wh.countries)

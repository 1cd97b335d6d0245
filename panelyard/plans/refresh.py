"""Full refresh and restart: every step from stored responses to published tables.

Steps, in order (each writes its output as a snapshot tagged with the run id
and records a start and an end audit event with rows in and out):

``extract_<s>``   decode the stored responses of source ``s``;
``transform_<s>`` clean keys and numbers, apply the year floor, average each
                  fetch run and keep the last run per key;
``load_<s>``      upsert into the staging table of ``s``;
``integration_dim_country``, ``integration_long``, ``integration_wide_sql``
                  dimension, long mart and wide mart;
``publish_spark`` optional Parquet export with catalog table, and JDBC.

A failing ingest step stops the run before the marts; a failing publish is
recorded and leaves the marts valid. A restart reads the audit events of a
stopped run, skips the steps that ended OK (their outputs are committed
snapshots of that run) and resumes at the first step without an OK end;
snapshots a stopped step half-wrote were never committed, so they are never
read.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelyard.catalogs import YEAR_MIN, wide_measures
from panelyard.operators.union import stack_by_name
from panelyard.plans import audit, ingest, marts, publish
from panelyard.plans.audit import RunLog
from panelyard.plans.inputs import Warehouse
from panelyard.plans.store import SnapshotStore
from panelyard.schemas import STAGING
from panelyard.session import fresh_dir, utc_now
from panelyard.sources.sdmx import (
    candidate_report, decode_body_weight, decode_health_accounts, decode_tax_rate, observation_rows,
)
from panelyard.sources.who import decode_who
from panelyard.sources.worldbank import decode_worldbank

log = logging.getLogger(__name__)

SOURCES = ("who", "worldbank", "sdmx")
STEPS = tuple(f"{kind}_{s}" for s in SOURCES for kind in ("extract", "transform", "load")) + (
    "integration_dim_country", "integration_long", "integration_wide_sql", "publish_spark")

OUTPUT = {
    **{f"extract_{s}": f"extract_{s}" for s in SOURCES},
    **{f"transform_{s}": f"transform_{s}" for s in SOURCES},
    **{f"load_{s}": f"staging_{s}" for s in SOURCES},
    "integration_dim_country": "dim_country",
    "integration_long": "long_mart",
    "integration_wide_sql": "wide_mart",
    "publish_spark": None,
}

EXTRACT_COLUMNS = ["run_id", "country", "year", "indicator", "value"]


@dataclass
class RefreshOptions:
    year_min: int | None = YEAR_MIN
    load_ts: datetime | None = None
    publish: bool = True
    export_root: str | None = None
    jdbc_url: str | None = None
    jdbc_driver: str | None = None
    database: str = "reporting"
    staged: DataFrame | None = None


class Refresh:
    """One refresh run over a warehouse folder, writing into a snapshot store."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse, store: SnapshotStore, run_log: RunLog,
                 options: RefreshOptions | None = None):
        self.spark, self.wh, self.store, self.log = spark, warehouse, store, run_log
        self.opt = options or RefreshOptions()
        self.load_ts = self.opt.load_ts or utc_now()
        self.tag = str(run_log.run_id)
        self.rows: dict[str, int | None] = {}

    # -- helpers ----------------------------------------------------------------

    def _write(self, step: str, df: DataFrame, **checks) -> DataFrame:
        obs = Observation(f"rows_{step}_{self.tag}")
        snap = self.store.write(OUTPUT[step], df.observe(obs, F.count(F.lit(1)).alias("rows")), tag=self.tag, **checks)
        self.rows[step] = int(obs.get["rows"])
        return snap

    def _output(self, step: str) -> DataFrame:
        return self.store.read(OUTPUT[step])

    def _long_input(self) -> DataFrame:
        current = self._output("integration_long")
        return current if current is not None else self.wh.table("mart_rows")

    def _dimension_input(self) -> DataFrame:
        current = self._output("integration_dim_country")
        return current if current is not None else marts.dimension_rows(self.wh.countries)

    def _staged_input(self) -> DataFrame:
        if self.opt.staged is not None:
            return self.opt.staged
        return stack_by_name([*(self._stored_staging(s).withColumn("source", F.lit(s)) for s in SOURCES),
                              self._other_staging()])

    def _rows_of(self, step: str) -> int | None:
        if step not in self.rows:
            out = self._output(step)
            self.rows[step] = None if out is None else int(out.count())
        return self.rows[step]

    def _stored_staging(self, source: str) -> DataFrame:
        current = self.store.read(f"staging_{source}", STAGING)
        return current if current is not None else self.wh.staged(source)

    def _other_staging(self) -> DataFrame | None:
        """Staged rows of sources that no step fetches; they reach the long mart as they are."""
        return self.wh.staged_besides(SOURCES)

    # -- steps ------------------------------------------------------------------

    def extract(self, source: str) -> DataFrame:
        p, c = self.wh.responses(f"source = '{source}'"), self.wh.countries
        if source == "who":
            rows = decode_who(p, c)
        elif source == "worldbank":
            rows = decode_worldbank(p, c)
        else:
            kept = self.store.write("sdmx_observations", observation_rows(p, c), tag=self.tag)
            self.store.write("sdmx_candidates", candidate_report(p, c, kept), tag=self.tag)
            rows = stack_by_name([decode_health_accounts(p, c, kept).select(*EXTRACT_COLUMNS),
                                  decode_body_weight(p, c, kept).select(*EXTRACT_COLUMNS),
                                  decode_tax_rate(p, c, kept).select(*EXTRACT_COLUMNS)])
        return self._write(f"extract_{source}", rows.select(*EXTRACT_COLUMNS))

    def transform(self, source: str) -> DataFrame:
        extracted = self._output(f"extract_{source}")
        obs = ingest._clean(extracted, keep_null_values=(source == "sdmx"), year_min=self.opt.year_min)
        latest = ingest.batch_result(obs, self.wh.payloads, source)
        return self._write(f"transform_{source}", latest)

    def load(self, source: str) -> DataFrame:
        batch = self._output(f"transform_{source}")
        snap = ingest.load_staging(self.store, source, self.wh.staged(source), batch, self.load_ts, self.tag)
        self.rows[f"load_{source}"] = self._rows_of(f"transform_{source}")
        return snap

    def dimension(self) -> DataFrame:
        merged = marts.upsert_dimension(self.store.read("dim_country"), self.wh.countries)
        return self._write("integration_dim_country", merged, key=["iso3"], lengths={"iso3": 3})

    def long_mart(self) -> DataFrame:
        batch = self.store.write("long_batch", marts.long_batch(self._staged_input(), self.opt.year_min, self.load_ts), tag=self.tag)
        snap = marts.load_long_mart(self.store, self.wh.table("mart_rows"), batch, self.tag)
        self.rows["integration_long"] = int(snap.count())
        return snap

    def wide_mart(self) -> DataFrame:
        measures = wide_measures(self.wh.catalog)
        wide = marts.wide_mart(self._long_input(), self._dimension_input(), measures)
        return self._write("integration_wide_sql", wide, key=["iso3", "year"])

    def publish_all(self) -> None:
        wide = self._output("integration_wide_sql")
        root = self.opt.export_root or f"{self.store.root}/export"
        publish.publish_parquet(self.spark, wide, root, self.opt.database, read_back=False)
        if self.opt.jdbc_url:
            publish.publish_jdbc(wide, self.opt.jdbc_url, "country_year_wide", self.opt.jdbc_driver)
        self.store.write("publish_profile", publish.profile(wide), tag=self.tag)
        self.rows["publish_spark"] = self._rows_of("integration_wide_sql")

    # -- driver -----------------------------------------------------------------

    def _rows_in(self, step: str) -> int | None:
        kind, _, source = step.partition("_")
        if kind == "extract":
            return int(self.wh.table("api_payloads").where(F.col("source") == source).count())
        if kind == "transform":
            return self._rows_of(f"extract_{source}")
        if kind == "load":
            return self._rows_of(f"transform_{source}")
        if step == "integration_dim_country":
            return int(self.wh.countries.count())
        if step == "integration_long":
            return int(self._staged_input().count())
        if step == "integration_wide_sql":
            return int(self._long_input().count())
        return self._rows_of("integration_wide_sql")

    def _run_step(self, step: str) -> None:
        rows_in = self._rows_in(step)
        with self.log.step(step, rows_in=rows_in) as handle:
            kind, _, source = step.partition("_")
            if kind == "extract":
                self.extract(source)
            elif kind == "transform":
                self.transform(source)
            elif kind == "load":
                self.load(source)
            elif step == "integration_dim_country":
                self.dimension()
            elif step == "integration_long":
                self.long_mart()
            elif step == "integration_wide_sql":
                self.wide_mart()
            else:
                self.publish_all()
            handle.rows_out = self.rows.get(step)

    def run_only(self, steps: tuple[str, ...]) -> None:
        """Run just these steps, in refresh order, each audited."""
        for step in STEPS:
            if step in steps:
                self._run_step(step)

    def run(self, finished: frozenset[str] = frozenset(), stop_before: str | None = None) -> DataFrame | None:
        """Run the steps in order, skipping ``finished`` ones whose output this run committed.

        Returns the wide mart, or None when stopped before it was built.
        """
        resumed = False
        for step in STEPS:
            if step == stop_before:
                return None
            if step == "publish_spark" and not self.opt.publish:
                continue
            out = OUTPUT[step]
            done = step in finished and (out is None or self.store.current_tag(out) == self.tag)
            if done and not resumed:
                continue
            resumed = True
            if step == "publish_spark":
                try:
                    self._run_step(step)
                except Exception:
                    log.exception("publish failed; the marts stay valid")
                continue
            self._run_step(step)
        return self._output("integration_wide_sql").orderBy("iso3", "year")


def finished_steps(events: DataFrame, run_id: int) -> frozenset[str]:
    """Steps of ``run_id`` whose latest end event is OK; a step that failed when it was repeated is not finished."""
    ends = events.where((F.col("run_id") == F.lit(run_id)) & (F.col("kind") == "end") & F.col("step").isin(*STEPS))
    latest = ends.groupBy("step").agg(F.max_by("status", F.struct("event_ts", "event_id")).alias("status"))
    return frozenset(r["step"] for r in latest.where("status = 'OK'").collect())


def run_steps(spark: SparkSession, base_dir: str, label: str, steps: tuple[str, ...],
              options: RefreshOptions | None = None) -> SnapshotStore:
    """Run some refresh steps over ``base_dir`` in a fresh store, with their audit events."""
    root = fresh_dir(spark, label)
    store = SnapshotStore(spark, root)
    Refresh(spark, Warehouse(spark, base_dir), store, RunLog(spark, root), options).run_only(steps)
    return store


def full_refresh(spark: SparkSession, base_dir: str, publish_outputs: bool = True) -> DataFrame:
    """All steps from the stored responses and state of ``base_dir``; returns the wide mart."""
    root = fresh_dir(spark, "refresh")
    store = SnapshotStore(spark, root)
    run = Refresh(spark, Warehouse(spark, base_dir), store, RunLog(spark, root),
                  RefreshOptions(publish=publish_outputs))
    return run.run()


def publish_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the stored long mart, refresh, and bring the export up to date; returns the countries and years rewritten."""
    wh, root = Warehouse(spark, base_dir), fresh_dir(spark, "publish-update")
    before = marts.wide_mart(wh.table("mart_rows"), marts.dimension_rows(wh.countries), wide_measures(wh.catalog))
    publish.publish_parquet(spark, before, f"{root}/export", read_back=False)
    wide = full_refresh(spark, base_dir, publish_outputs=False)
    return publish.update_parquet(spark, wide, f"{root}/export")


def resume(spark: SparkSession, base_dir: str, store: SnapshotStore, run_log: RunLog,
           options: RefreshOptions | None = None) -> DataFrame:
    """Resume the run of ``run_log`` from its first step without an OK end."""
    finished = finished_steps(run_log.events(), run_log.run_id)
    return Refresh(spark, Warehouse(spark, base_dir), store, run_log, options).run(finished=finished)


def refresh_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the latest stopped run of the stored audit events, then restart it.

    The refresh is run under the same run id up to the first step that the
    stored events do not show as finished, then resumed from its own audit
    events. The result equals a full refresh over the same inputs.
    """
    wh = Warehouse(spark, base_dir)
    events = wh.table("step_events")
    stopped = audit.stopped_runs(audit.fold_events(events))
    row = stopped.orderBy(F.col("run_id").desc()).limit(1).collect()
    run_id = int(row[0]["run_id"]) if row else None
    finished = finished_steps(events, run_id) if row else frozenset()
    redo = next((s for s in STEPS if s not in finished), None) if row else None
    root = fresh_dir(spark, "restart")
    store = SnapshotStore(spark, root)
    run_log = RunLog(spark, root, run_id=run_id)
    options = RefreshOptions()
    first = Refresh(spark, wh, store, run_log, options)
    first.run(stop_before=redo)
    return resume(spark, base_dir, store, run_log, options)

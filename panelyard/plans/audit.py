"""Step audit: append-only events and their fold into one row per step run.

Each step writes a ``start`` event before it runs and an ``end`` event with
``OK`` or ``ERROR`` after; a later ``rows_out`` event may correct the row
count. Events are appended as small Parquet files, so the log survives a
killed driver: a step with a start and no end shows a null status.
The fold is one aggregation per ``step_id``, independent of arrival order.
"""

from __future__ import annotations

import itertools
import json
import time
import traceback
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.schemas import STEP_EVENTS
from panelyard.session import utc_now

_counter = itertools.count()


def _new_id() -> int:
    return (time.time_ns() // 1000) * 1000 + next(_counter) % 1000


def fold_events(events: DataFrame) -> DataFrame:
    """Latest state of each step run (one row per ``step_id``).

    ``start_ts`` and ``rows_in`` come from the start event; ``end_ts``,
    ``status`` and ``error_msg`` from the end event (null when there is none);
    ``rows_out`` from the end or ``rows_out`` event with the latest
    ``event_ts``, ties broken by the larger ``event_id``.
    """
    is_start = F.col("kind") == "start"
    is_end = F.col("kind") == "end"
    is_count = F.col("kind").isin("end", "rows_out")
    order = F.struct("event_ts", "event_id")
    return events.groupBy("step_id").agg(
        F.max_by("run_id", order).alias("run_id"),
        F.max_by("step", order).alias("step"),
        F.min_by(F.when(is_start, F.col("event_ts")), F.when(is_start, order)).alias("start_ts"),
        F.max_by(F.when(is_end, F.col("event_ts")), F.when(is_end, order)).alias("end_ts"),
        F.max_by(F.when(is_end, F.col("status")), F.when(is_end, order)).alias("status"),
        F.min_by(F.when(is_start, F.col("rows_in")), F.when(is_start, order)).alias("rows_in"),
        F.max_by(F.when(is_count, F.col("rows_out")), F.when(is_count, order)).alias("rows_out"),
        F.max_by(F.when(is_end, F.col("error_msg")), F.when(is_end, order)).alias("error_msg"),
    )


def stopped_runs(log: DataFrame) -> DataFrame:
    """Runs with a step whose status is null or ERROR, with the step to redo.

    ``last_ok_step``: latest started OK step; ``redo_step``: earliest started
    step that is not OK; ``failed``: that step ended in ERROR.
    """
    order = F.struct("start_ts", "step_id")
    not_ok = F.col("status").isNull() | (F.col("status") != "OK")
    agg = log.groupBy("run_id").agg(
        F.max(not_ok.cast("int")).alias("_bad"),
        F.max_by(F.when(F.col("status") == "OK", F.col("step")), F.when(F.col("status") == "OK", order)).alias("last_ok_step"),
        F.min_by(F.when(not_ok, F.col("step")), F.when(not_ok, order)).alias("redo_step"),
        F.min_by(F.when(not_ok, F.col("status")), F.when(not_ok, order)).alias("_redo_status"),
    )
    return agg.where(F.col("_bad") == 1).select(
        "run_id", "last_ok_step", "redo_step", F.coalesce(F.col("_redo_status") == "ERROR", F.lit(False)).alias("failed"))


def step_durations(log: DataFrame) -> DataFrame:
    """Per step name: finished OK runs, total/min/max/mean seconds, and ERROR count."""
    secs = (F.unix_micros("end_ts") - F.unix_micros("start_ts")).cast("double") / F.lit(1e6)
    ok = F.col("status") == "OK"
    agg = log.groupBy("step").agg(
        F.count(F.when(ok, 1)).alias("runs"),
        F.sum(F.when(ok, secs)).alias("total_s"),
        F.min(F.when(ok, secs)).alias("min_s"),
        F.max(F.when(ok, secs)).alias("max_s"),
        F.avg(F.when(ok, secs)).alias("mean_s"),
        F.count(F.when(F.col("status") == "ERROR", 1)).alias("failures"),
    )
    return agg.where(F.col("runs") > 0)


@dataclass
class StepHandle:
    step_id: int
    rows_out: int | None = None


class RunLog:
    """Append-only step events under ``<root>/run_log`` for one run id.

    Each event is one small JSON file written straight to the shared file
    system (no Spark job per event); the log is read back as a table with
    the step-event schema.
    """

    def __init__(self, spark: SparkSession, root: str, run_id: int | None = None):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/run_log"
        self.run_id = run_id if run_id is not None else _new_id()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _emit(self, step_id: int, step: str, kind: str, status=None, rows_in=None, rows_out=None, error_msg=None):
        now = utc_now()
        event_id = _new_id()
        record = {
            "event_id": event_id, "step_id": step_id, "run_id": self.run_id, "step": step, "kind": kind,
            "event_ts": now.isoformat() + "Z", "status": status,
            "rows_in": None if rows_in is None else int(rows_in),
            "rows_out": None if rows_out is None else int(rows_out),
            "error_msg": error_msg, "arrived_at": now.isoformat() + "Z",
        }
        p = self._Path(f"{self.path}/{event_id}.json")
        out = p.getFileSystem(self._conf).create(p, False)
        try:
            out.write(bytearray((json.dumps(record) + "\n").encode("utf-8")))
        finally:
            out.close()

    def events(self) -> DataFrame:
        return self.spark.read.schema(STEP_EVENTS).json(self.path)

    def latest(self) -> DataFrame:
        return fold_events(self.events())

    @contextmanager
    def step(self, name: str, rows_in: int | None = None):
        """Record a step: start now, end with OK and ``rows_out``, or ERROR and re-raise."""
        handle = StepHandle(_new_id())
        self._emit(handle.step_id, name, "start", rows_in=rows_in)
        try:
            yield handle
        except BaseException:
            self._emit(handle.step_id, name, "end", status="ERROR", error_msg=traceback.format_exc())
            raise
        self._emit(handle.step_id, name, "end", status="OK", rows_in=rows_in, rows_out=handle.rows_out)

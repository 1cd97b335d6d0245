"""Composed jobs: publish, audit, refresh with restart, and the streaming jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from helpers import same_rows
from panelyard.catalogs import KEY
from panelyard.plans import audit, ingest, marts, publish, refresh
from panelyard.plans.audit import RunLog
from panelyard.plans.inputs import Warehouse
from panelyard.plans.store import SnapshotStore
from panelyard.session import fresh_dir
from panelyard.streaming import payload_ingest

SMALL = "sf0.001"


def test_store_never_reads_uncommitted(spark):
    store = SnapshotStore(spark, fresh_dir(spark, "test_store"))
    df = spark.createDataFrame([("a", 1), ("a", 1)], "k string, v int")
    with pytest.raises(Exception):
        store.write("t", df, key=["k"])
    assert store.read("t") is None
    store.write("t", df.limit(1), key=["k"], tag="7")
    assert store.read("t").count() == 1 and store.current_tag("t") == "7"


def test_export_replaces_partitions(spark):
    wide = spark.createDataFrame([("AAA", "A", 2020, 1.0), ("BBB", "B", 2020, 2.0), ("BBB", "B", 2021, None)],
                                 "iso3 string, country_name string, year int, m double")
    root = fresh_dir(spark, "test_export")
    first, profile = publish.publish_parquet(spark, wide, root, "test_reporting", "wide_ext")
    assert sorted(tuple(r) for r in first.collect()) == sorted(tuple(r) for r in wide.collect())
    assert tuple(profile.first()) == (3, 2, 2, 2020, 2021)
    second, _ = publish.publish_parquet(spark, wide.where("iso3 = 'BBB'"), root, "test_reporting", "wide_ext")
    assert {r.iso3 for r in second.collect()} == {"BBB"}
    assert second.columns == wide.columns and dict(second.dtypes)["year"] == "int"


def test_jdbc_roundtrip(spark, data_root):
    back = publish.publish_wide_jdbc(spark, f"{data_root}/{SMALL}")
    expected = marts.wide_pivot_values(spark, f"{data_root}/{SMALL}")
    assert back.collect() == expected.collect()
    assert back.rdd.getNumPartitions() >= 1


def test_audit_records_errors(spark):
    log = RunLog(spark, fresh_dir(spark, "test_audit"))
    with log.step("first", rows_in=5) as h:
        h.rows_out = 3
    with pytest.raises(RuntimeError):
        with log.step("second", rows_in=2):
            raise RuntimeError("made-up failure for the test")
    rows = {r.step: r for r in log.latest().collect()}
    assert (rows["first"].status, rows["first"].rows_in, rows["first"].rows_out) == ("OK", 5, 3)
    assert rows["second"].status == "ERROR" and "made-up failure" in rows["second"].error_msg
    stopped = audit.stopped_runs(log.latest()).collect()
    assert [(r.last_ok_step, r.redo_step, r.failed) for r in stopped] == [("first", "second", True)]


def test_restart_after_failure_equals_full_refresh(spark, data_root, monkeypatch):
    base = f"{data_root}/{SMALL}"
    full = refresh.full_refresh(spark, base, publish_outputs=False).collect()
    root = fresh_dir(spark, "test_restart")
    store, log = SnapshotStore(spark, root), RunLog(spark, root)
    opts = refresh.RefreshOptions(publish=False)
    run = refresh.Refresh(spark, Warehouse(spark, base), store, log, opts)

    def broken(self):
        raise RuntimeError("made-up stop for the test")

    monkeypatch.setattr(refresh.Refresh, "long_mart", broken)
    with pytest.raises(RuntimeError):
        run.run()
    monkeypatch.undo()
    done = refresh.finished_steps(log.events(), log.run_id)
    assert "integration_dim_country" in done and "integration_long" not in done
    resumed = refresh.resume(spark, base, store, log, opts).collect()
    assert resumed == full
    steps = [r.step for r in log.latest().where("status = 'OK'").collect()]
    assert steps.count("extract_who") == 1


def _split_payloads(src: str, parts: int, reverse: bool) -> str:
    """The payload table cut into files that arrive one per micro-batch (latest fetch first when reversed)."""
    table = pq.read_table(src).sort_by([("fetched_at", "descending" if reverse else "ascending")])
    out = tempfile.mkdtemp(prefix="panelyard-arrivals-")
    step = max(1, -(-table.num_rows // parts))
    for i in range(0, table.num_rows, step):
        pq.write_table(table.slice(i, step), os.path.join(out, f"part-{i:06d}.parquet"))
    return out


def test_stream_ingest_any_arrival_order(spark, data_root):
    base = f"{data_root}/{SMALL}"
    wh = Warehouse(spark, base)
    expected = []
    for s in ("who", "worldbank", "sdmx"):
        merged = ingest.ingest_source(s, wh.payloads, wh.countries, wh.staged(s))
        expected += [(r.country, r.year, r.indicator, r.value, s) for r in merged.collect()]
    arrivals = _split_payloads(f"{base}/api_payloads.parquet", 4, reverse=True)
    root = fresh_dir(spark, "test_stream_ingest")
    job = payload_ingest.run_payload_ingest(spark, arrivals, root, wh.countries, wh.table("staged_obs"), max_files_per_trigger=1)
    got = [tuple(r) for r in job.staging().select(*KEY, "value", "source").collect()]
    ok, why = same_rows(got, expected)
    assert ok, why
    again = payload_ingest.run_payload_ingest(spark, arrivals, root, wh.countries, wh.table("staged_obs"))
    ok, why = same_rows([tuple(r) for r in again.staging().select(*KEY, "value", "source").collect()], expected)
    assert ok, why

"""Every step of a refresh records its rows, and the publish step its profile."""

from __future__ import annotations

import pytest

from panelyard.plans.audit import RunLog
from panelyard.plans.inputs import Warehouse
from panelyard.plans.refresh import Refresh, finished_steps
from panelyard.plans.store import SnapshotStore
from panelyard.session import fresh_dir
from panelyard.sources.tables import read_table


def test_steps_record_rows_in_and_out(spark, data_root):
    base, root = f"{data_root}/sf0.001", fresh_dir(spark, "test-steps")
    store, log = SnapshotStore(spark, root), RunLog(spark, root)
    steps = ("extract_worldbank", "integration_dim_country", "integration_wide_sql", "publish_spark")
    Refresh(spark, Warehouse(spark, base), store, log).run_only(steps)
    got = {r.step: (r.status, r.rows_in, r.rows_out) for r in log.latest().collect()}
    wide = store.read("wide_mart").count()
    assert got["extract_worldbank"][1] == read_table(spark, base, "api_payloads").where("source = 'worldbank'").count()
    assert got["publish_spark"] == ("OK", wide, wide)
    assert store.read("publish_profile").first()["rows"] == wide


def test_long_mart_keeps_staged_rows_of_other_sources(spark, data_root):
    class WithSurvey(Warehouse):
        """Also holds a made-up observation of a source that no step fetches."""

        def table(self, name):
            df = super().table(name)
            if name != "staged_obs":
                return df
            extra = df.limit(1).selectExpr(*(f"{new} as {c}" if (new := {
                "source": "'survey'", "country": "'MADE UP LAND'", "year": "2001", "indicator": "'made_up'", "value": "5.0"}.get(c))
                else c for c in df.columns))
            return df.unionByName(extra)

    root = fresh_dir(spark, "test-other-sources")
    store = SnapshotStore(spark, root)
    Refresh(spark, WithSurvey(spark, f"{data_root}/sf0.001"), store, RunLog(spark, root)).run_only(("integration_long",))
    got = store.read("long_mart").where("indicator = 'made_up'").select("country", "value", "source").collect()
    assert [tuple(r) for r in got] == [("MADE UP LAND", 5.0, "survey")]


def test_the_last_attempt_at_a_step_tells_whether_it_is_finished(spark):
    log = RunLog(spark, fresh_dir(spark, "test-attempts"))
    for step, works in (("load_who", False), ("load_who", True), ("load_sdmx", True), ("load_sdmx", False), ("extract_who", True)):
        if works:
            with log.step(step):
                pass
        else:
            with pytest.raises(RuntimeError), log.step(step):
                raise RuntimeError("made-up failure for the test")
    assert finished_steps(log.events(), log.run_id) == {"load_who", "extract_who"}

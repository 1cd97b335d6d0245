"""Tables kept in parts: a batch rewrites the years that it holds and nothing else."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelyard.operators.constraints import ConstraintViolation
from panelyard.plans import ingest
from panelyard.plans.store import SnapshotStore
from panelyard.schemas import STAGING
from panelyard.session import fresh_dir

T1, T2 = datetime(2025, 1, 1), datetime(2025, 2, 1)


def files(store, name):
    """Data files of the current version by their year."""
    paths = store.read(name).inputFiles()
    return {p.split("_part=")[1].split("/")[0]: (p, os.path.getmtime(p.removeprefix("file://"))) for p in paths}


def test_a_batch_of_one_year_leaves_other_years_alone(spark):
    store = SnapshotStore(spark, fresh_dir(spark, "test-parts"))
    stored = spark.createDataFrame([("A", y, "i", float(y), T1) for y in range(2000, 2005)], STAGING)
    batch = spark.createDataFrame([("A", 2003, "i", None), ("B", 2003, "i", 1.0)], "country string, year int, indicator string, value double")
    ingest.load_staging(store, "who", stored, batch.where("country = 'C'"), T1)
    before = files(store, "staging_who")
    assert set(before) == {"2000", "2001", "2002", "2003", "2004"}

    got = ingest.load_staging(store, "who", stored.limit(0), batch, T2, tag="7")
    after = files(store, "staging_who")
    assert {y for y in after if after[y] != before[y]} == {"2003"}
    assert store.current_tag("staging_who") == "7" and got.schema == store.read("staging_who").schema == STAGING
    want = {("A", y, float(y), T1) for y in range(2000, 2005) if y != 2003} | {("A", 2003, None, T2), ("B", 2003, 1.0, T2)}
    assert {(r.country, r.year, r.value, r.load_ts) for r in store.read("staging_who").collect()} == want


def test_new_parts_count_only_after_their_check(spark):
    store = SnapshotStore(spark, fresh_dir(spark, "test-parts"))
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    store.write_parts("t", good, F.col("v"), key=["k", "v"])
    with pytest.raises(ConstraintViolation):
        store.write_parts("t", good.union(good), F.col("v"), ["1", "2"], key=["k", "v"])
    assert sorted(map(tuple, store.read("t").collect())) == [("a", 1), ("b", 2)]
    store.write_parts("t", good.where("v = 3"), F.col("v"), ["1"])
    assert [tuple(r) for r in store.read("t").collect()] == [("b", 2)]
    store.write_parts("t", good.where("v = 3"), F.col("v"), ["2"])
    assert store.read("t").count() == 0 and store.read("t").columns == ["k", "v"]
    assert store.read_parts("t", ["1", "9"]).count() == 0 and store.read_parts("absent", ["1"]) is None

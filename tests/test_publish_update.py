"""A published table brought up to date by writing only what changed."""

from __future__ import annotations

import os

from panelyard.plans import publish
from panelyard.session import fresh_dir

WIDE = "iso3 string, country_name string, year int, m double, n double"


def test_only_changed_partitions_are_written(spark):
    root = fresh_dir(spark, "test-update")
    old = [("AAA", "A", 2020, 1.0, None), ("AAA", "A", 2021, 2.0, 5.0), ("BBB", "B", 2020, 3.0, float("inf")), ("CCC", "C", 2020, 4.0, 4.0)]
    new = [("AAA", "A", 2020, 1.0 + 1e-12, None), ("AAA", "A", 2021, None, 6.0), ("BBB", "B", 2020, 3.0, float("inf")),
           ("BBB", "B", 2022, None, None), ("DDD", "D", 2020, 1.0, None)]
    publish.publish_parquet(spark, spark.createDataFrame(old, WIDE), root, "test_updates", "wide", read_back=False)
    before = {p: os.path.getmtime(p.removeprefix("file://")) for p in spark.table("test_updates.wide").inputFiles()}

    wide = spark.createDataFrame(new, WIDE)
    got = {tuple(r) for r in publish.update_parquet(spark, wide, root, "test_updates", "wide").collect()}
    assert got == {("AAA", 2021, "replaced", 2), ("BBB", 2022, "added", 0), ("DDD", 2020, "added", 1)}
    table = publish.read_published(spark, "test_updates.wide", wide.schema)
    assert sorted(map(str, table.collect())) == sorted(map(str, [*wide.where("year > 2020 or iso3 != 'AAA'").collect(),
                                                                 *spark.createDataFrame(old[:1], WIDE).collect()]))
    kept = [p for p in table.inputFiles() if p in before]
    assert len(kept) == 2 and all(os.path.exists(p.removeprefix("file://")) and
                                  os.path.getmtime(p.removeprefix("file://")) == t for p, t in before.items())
    assert publish.update_parquet(spark, wide, root, "test_updates", "wide").count() == 0

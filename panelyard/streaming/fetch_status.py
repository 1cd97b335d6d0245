"""Following fetch runs while their responses arrive: which series are complete, and which pages to request again.

Each series of a run keeps a small state: how many responses came, how many pages
the service declared, and which of them are answered. A late response updates its
own series alone. The status table is kept in parts by run, so a micro-batch rewrites
only the runs that it holds responses of.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from panelyard.plans.store import SnapshotStore
from panelyard.schemas import API_PAYLOADS
from panelyard.session import fresh_dir
from panelyard.sources.fetch import declared_pages
from panelyard.sources.payloads import parse_body, repeated_keys_allowed
from panelyard.sources.tables import stream_path

SERIES = ["run_id", "source", "dataset", "indicator"]
STATUS = ("run_id long, source string, dataset string, indicator string, responses long, pages_expected int, "
          "missing_pages array<int>, status string")
STATE = "responses long, pages int, answered array<int>"


def complete_json(body: Column) -> Column:
    """The body as a variant if it is one whole JSON object or array and nothing else, else null."""
    alone = parse_body(F.concat(F.lit("["), body, F.lit("]")))  # text behind the value breaks the outer array
    kind = F.schema_of_variant(F.try_variant_get(alone, "$[0]", "variant"))
    return F.when((F.size(F.try_variant_get(alone, "$", "array<variant>")) == 1) & kind.rlike("^(OBJECT|ARRAY)<"),
                  F.try_variant_get(alone, "$[0]", "variant"))


def answers(payloads: DataFrame) -> DataFrame:
    """Per response: its series and page, whether it is ``good``, and the ``pages`` that it declares."""
    with repeated_keys_allowed(payloads.sparkSession):
        parsed = payloads.select(*SERIES, "page", F.when(F.col("status") == 200, complete_json(F.col("body"))).alias("doc"))
    pages = F.when(F.col("source") == "worldbank", declared_pages(F.col("doc")))
    return parsed.select(*SERIES, "page", F.col("doc").isNotNull().alias("good"), pages.alias("pages"))


def follow(series: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Adds newly arrived answers to the state of their series and gives its status."""
    responses, pages, answered = state.get if state.exists else (0, 1, [])
    answered = set(answered)
    for df in arrived:
        good = df[df["good"]]
        responses += len(df)
        pages = max(pages, int(good["pages"].max()) if good["pages"].notna().any() else 1)
        answered |= {int(p) for p in good["page"].dropna()}
    state.update((responses, pages, sorted(answered)))
    missing = [p for p in range(1, pages + 1) if p not in answered]
    status = "complete" if not missing else "failed" if len(missing) == pages else "partial"
    yield pd.DataFrame([(*series, responses, pages, missing, status)],
                       columns=[*SERIES, "responses", "pages_expected", "missing_pages", "status"])


def follow_fetch_runs(spark: SparkSession, source_path: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every response file not seen yet; returns the status of all series so far.

    Progress and state are kept under ``root``, so a later call goes on where
    this one ended, and a broken batch is repeated without counting twice.
    """
    store = SnapshotStore(spark, f"{root.rstrip('/')}/tables")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = store.write("fetch_status_batch", batch)
        runs = [r[0] for r in new.select(F.col("run_id").cast("string")).distinct().collect()]  # a few fetch runs
        before = store.read_parts("fetch_status", runs)
        both = new.withColumn("_new", F.lit(1))
        if before is not None:
            both = both.unionByName(before.withColumn("_new", F.lit(0)))
        found = [c for c in new.columns if c not in SERIES]
        latest = both.groupBy(*SERIES).agg(F.max_by(F.struct(*found), "_new").alias("s")).select(*SERIES, "s.*")
        store.write_parts("fetch_status", latest, F.col("run_id"), runs)

    reader = spark.readStream.schema(API_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    status = answers(reader.parquet(source_path)).groupBy(*SERIES).applyInPandasWithState(
        follow, STATUS, STATE, "update", GroupStateTimeout.NoTimeout)
    (status.writeStream.outputMode("update").option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
     .foreachBatch(update).trigger(availableNow=True).start().awaitTermination())
    found = store.read("fetch_status")
    return spark.createDataFrame([], STATUS) if found is None else found


def stream_fetch_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status of every series of the stored responses, read as a stream."""
    return follow_fetch_runs(spark, stream_path(spark, base_dir, "api_payloads"), fresh_dir(spark, "fetch-status"))

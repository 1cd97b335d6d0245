"""Stored responses ingested as they arrive, keeping the three staging tables current.

Each micro-batch (``foreachBatch``):

1. parses its responses and lands them in ``landed``, partitioned by source, run and
   batch attempt (a replayed batch is not landed twice);
2. finds the requests it belongs to: a late page or fallback candidate changes what
   its own request gives, and nothing else of the run;
3. decodes the landed responses of those requests and replaces their sums per key in
   ``request_sums``, where only the parts of their runs are rewritten;
4. brings the staging tables up to date for the groups of indicators that changed:
   stored rows plus, per key, the mean of the latest run holding it.

The result is therefore independent of arrival order and micro-batch split, and late
rows of an earlier run take that run's place in the ordering. A run's place is its
earliest fetch time; should a late response move it, all indicators of the run are
brought up to date. A batch that broke off is done again in full. Progress is
checkpointed under the job's shared folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyard.catalogs import KEY, YEAR_MIN
from panelyard.operators.joins import bounded_broadcast
from panelyard.operators.union import stack_by_name
from panelyard.operators.upsert import keyed_upsert, with_load_ts
from panelyard.plans import ingest
from panelyard.plans.store import SnapshotStore
from panelyard.schemas import API_PAYLOADS, STAGING
from panelyard.session import fresh_dir, new_run_id, utc_now
from panelyard.sources.payloads import request_name, with_documents
from panelyard.sources.tables import read_table, stream_path

SOURCES = ("who", "worldbank", "sdmx")
#: Indicators are kept in this many groups; a batch rewrites the groups that it changes.
GROUPS = 64
LANDED = T.StructType([f for f in API_PAYLOADS.fields if f.name != "body"] + [
    T.StructField("doc", T.VariantType()), T.StructField("request", T.StringType()), T.StructField("attempt", T.StringType())])
REQUEST = ["source", "run_id", "request"]


def _run_part() -> Column:
    return F.concat_ws("-", "source", "run_id")


def _group() -> Column:
    return F.pmod(F.xxhash64("indicator"), F.lit(GROUPS)).cast("string")


class PayloadIngest:
    """State and micro-batch logic of the streaming payload ingest."""

    def __init__(self, spark: SparkSession, root: str, countries: DataFrame, stored: DataFrame,
                 year_min: int | None = YEAR_MIN):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = SnapshotStore(spark, f"{self.root}/tables")
        self.countries = countries
        self.stored = stored
        self.year_min = year_min

    # An attempt to land a batch counts only once its commit marker exists, so a batch
    # replayed after a crash between the write and the marker is never read twice.

    def landed(self, requests: DataFrame | None = None) -> DataFrame:
        """Landed responses, of some requests only where these are given."""
        attempts = [a for a in (self.store.tag_of("landed", b) for b in self.store.versions("landed")) if a]
        if not attempts:
            return self.spark.createDataFrame([], LANDED).drop("attempt")
        table = (self.spark.read.schema(LANDED).option("basePath", f"{self.root}/landed").parquet(f"{self.root}/landed")
                 .where(F.col("attempt").isin(*attempts)).drop("attempt"))
        return table if requests is None else table.join(bounded_broadcast(requests), REQUEST, "left_semi")

    def land(self, batch: DataFrame, batch_id: int) -> bool:
        """Land a micro-batch once; False when it was already committed."""
        name = f"{batch_id:012d}"
        if name in self.store.versions("landed"):
            return False
        attempt = f"{name}-{new_run_id()}"
        (with_documents(batch).withColumn("request", request_name(F.col("dataset"), F.col("indicator")))
         .withColumn("attempt", F.lit(attempt)).write.mode("append")
         .partitionBy("source", "run_id", "attempt").parquet(f"{self.root}/landed"))
        self.store.commit_external("landed", name, attempt)
        return True

    def _request_sums(self, responses: DataFrame) -> DataFrame:
        parts = []
        for source in SOURCES:
            obs = ingest.OBSERVATIONS[source](responses, self.countries, self.year_min)
            parts.append(obs.withColumn("source", F.lit(source)).groupBy(*REQUEST, *KEY)
                         .agg(F.sum("value").alias("total"), F.count("value").alias("n")))
        return stack_by_name(parts)

    def _run_starts(self, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Start times of all runs, and the runs among ``runs`` whose known start has moved."""
        of_runs = self.landed().join(bounded_broadcast(runs), ["source", "run_id"], "left_semi")
        new = reduce(DataFrame.unionByName, [
            ingest.run_responses(of_runs, s).groupBy("source", "run_id").agg(F.min("fetched_at").alias("run_started_at"))
            for s in SOURCES])
        new = self.store.write("run_starts_batch", new)
        old = self.store.read("run_starts")
        if old is None:
            return new, new.limit(0)
        moved = old.join(new.withColumnRenamed("run_started_at", "_new"), ["source", "run_id"]).where("run_started_at != _new")
        return keyed_upsert(old, new, ["source", "run_id"]), moved.select("source", "run_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*[f.name for f in API_PAYLOADS.fields])
        done = f"{batch_id:012d}"
        if done in self.store.versions("batches"):
            return
        again = not self.land(batch, batch_id)
        requests = (batch.select("source", "run_id", request_name(F.col("dataset"), F.col("indicator")).alias("request"))
                    .where(F.col("source").isin(*SOURCES)).distinct().checkpoint())
        runs = requests.select("source", "run_id").distinct()

        fresh = self.store.write("request_sums_batch", self._request_sums(self.landed(requests)))
        touched = [r[0] for r in runs.select(_run_part()).collect()]  # a few fetch runs
        before = self.store.read_parts("request_sums", touched)
        starts, moved = self._run_starts(runs)
        changed, sums = fresh.select("indicator"), fresh
        if before is not None:
            old = before.join(bounded_broadcast(requests), REQUEST, "left_semi")
            changed = changed.union(old.select("indicator")).union(before.join(moved, ["source", "run_id"], "left_semi").select("indicator"))
            sums = before.join(bounded_broadcast(requests), REQUEST, "left_anti").select(*fresh.columns).unionByName(fresh)
        groups = None if again or not self.store.exists("staging_sdmx") else [r[0] for r in changed.select(_group()).distinct().collect()]
        sums = self.store.write_parts("request_sums", sums, _run_part(), touched)
        self._update_staging(sums, self.store.write("run_starts", starts), groups)
        self.store.commit_external("batches", done)

    def _update_staging(self, sums: DataFrame, starts: DataFrame, groups: list[str] | None) -> None:
        """Write the staging rows of some groups of indicators anew, or of all."""
        def chosen(df: DataFrame) -> DataFrame:
            return df if groups is None else df.where(_group().isin(*groups))

        means = chosen(sums).groupBy("source", "run_id", *KEY).agg((F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("value"))
        latest = means.join(bounded_broadcast(starts), ["source", "run_id"]).groupBy("source", *KEY).agg(
            F.max_by("value", F.struct("run_started_at", "run_id")).alias("value"))
        latest = self.store.write("staging_batch", with_load_ts(latest, utc_now()))
        columns = [f.name for f in STAGING.fields]
        for source in SOURCES:
            stored = chosen(self.stored.where(F.col("source") == source)).select(*columns)
            merged = keyed_upsert(stored, latest.where(F.col("source") == source).select(*columns), list(KEY))
            self.store.write_parts(f"staging_{source}", merged, _group(), groups, key=list(KEY))

    def staging(self) -> DataFrame:
        """The three staging tables with their source."""
        parts = []
        for source in SOURCES:
            t = self.store.read(f"staging_{source}", STAGING)
            if t is None:
                t = self.stored.where(F.col("source") == source).select(*[f.name for f in STAGING.fields])
            parts.append(t.withColumn("source", F.lit(source)))
        return reduce(lambda a, b: a.unionByName(b), parts)


def run_payload_ingest(spark: SparkSession, source_path: str, root: str, countries: DataFrame, stored: DataFrame,
                       max_files_per_trigger: int | None = None) -> PayloadIngest:
    """Process every available payload file under ``source_path`` with checkpointed progress."""
    job = PayloadIngest(spark, root, countries, stored)
    reader = spark.readStream.schema(API_PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source_path).writeStream
        .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .foreachBatch(job.process).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return job


def stream_payload_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging rows of all three sources after streaming the stored responses of ``base_dir``."""
    countries = read_table(spark, base_dir, "country_list")
    stored = read_table(spark, base_dir, "staged_obs")
    job = run_payload_ingest(spark, stream_path(spark, base_dir, "api_payloads"), fresh_dir(spark, "stream_ingest"),
                             countries, stored)
    return job.staging().select("country", "year", "indicator", "value", "source")


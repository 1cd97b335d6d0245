"""Session helpers and the shared working folder.

Jobs that write snapshots, exports or streaming checkpoints put them under
the folder the cluster names in ``spark.checkpoint.dir``; that folder is
shared by every executor, so it survives the loss of any one of them.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "panelyard", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE on, UI off.

    A JSON object that repeats a key keeps its last value (as JSON parsers
    usually do) instead of failing the decode of the whole table.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
        .config("spark.ui.enabled", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error if unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; jobs need a shared folder for snapshots")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only when none is set."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    spark.conf.set(CHECKPOINT_CONF, fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id: UTC time to the microsecond plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new folder path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/panelyard/{label}/{new_run_id()}"


def utc_now() -> datetime:
    """The current time in UTC, truncated to microseconds (one load timestamp)."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_parallelism(spark: SparkSession, tasks: int):
    """Cap the tasks that list partition folders (one per folder by default) while inside."""
    before = spark.conf.get(LISTING_PARALLELISM, None)
    spark.conf.set(LISTING_PARALLELISM, str(tasks))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(LISTING_PARALLELISM)
        else:
            spark.conf.set(LISTING_PARALLELISM, before)


def cluster_settings(input_bytes: int, executor_cores: int, executors: int,
                     target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on ``executors`` x ``executor_cores`` slots.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input (at least two waves of tasks) and AQE coalesces small ones and splits
    skewed ones at run time; file splits stay at the target size so each scan
    task fits executor memory.
    """
    slots = max(1, executor_cores * executors)
    shuffle = max(2 * slots, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    }

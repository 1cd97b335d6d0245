"""Reading the stored tables of a warehouse folder with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelyard.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A stored table read with its declared schema (no inference)."""
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def read_optional(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The table, or None when it does not exist."""
    if not path_exists(spark, table_path(base_dir, name)):
        return None
    return read_table(spark, base_dir, name)


def stream_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """A path a file stream source can watch for table ``name``.

    A folder table is watched as is. A single-file table is matched through a
    glob of its own name (a file stream source watches folders, and a glob
    lets it treat the one file as the folder's content).
    """
    path = table_path(base_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{base_dir.rstrip('/')}/{name}.[p]arquet"

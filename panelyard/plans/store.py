"""Snapshot tables on plain Parquet.

Parquet has no ``MERGE`` and a job may not overwrite a path it also reads,
so every write of a table goes to a new version folder
``<root>/<table>/<version>``. The version becomes current only after the
write succeeded and its constraint checks passed, by creating the marker
``<root>/<table>/_commits/<version>``. Readers take the greatest committed
version, so a half-written snapshot -- from a failed check, a killed job or a
lost executor -- is never read. Old versions are kept; nothing is deleted.
Versions are sortable UTC timestamps. A single writer per table is assumed.

A table can also be kept in parts (``write_parts``), for example one for each
year. A version then holds the parts that it changed, and its marker lists where
every part of the table lies. An upsert thus reads and writes only the parts
that its batch touches, and the files of all others stay as they are.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyard.operators.constraints import ConstraintViolation, breaks_constraints
from panelyard.operators.upsert import keyed_upsert
from panelyard.session import listing_parallelism, new_run_id

PART = "_part"


class SnapshotStore:
    """Versioned tables under one root folder on a shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions, oldest first."""
        p, fs = self._fs(f"{self.table_dir(name)}/_commits")
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def current_version(self, name: str) -> str | None:
        v = self.versions(name)
        return v[-1] if v else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str, schema: T.StructType | None = None, version: str | None = None) -> DataFrame | None:
        """The current (or given) committed version, or None when there is none."""
        version = version or self.current_version(name)
        if version is None:
            return None
        listed = self._listed(name, version)
        if listed is not None:
            return self._read_parts(name, listed, listed["parts"], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(f"{self.table_dir(name)}/{version}")

    def current_tag(self, name: str) -> str | None:
        """The tag committed with the current version (for example the writing run's id)."""
        version = self.current_version(name)
        if version is None:
            return None
        return self.tag_of(name, version)

    def tag_of(self, name: str, version: str) -> str | None:
        """The tag committed with ``version`` of table ``name``."""
        p, fs = self._fs(f"{self.table_dir(name)}/_tags/{version}")
        if not fs.exists(p):
            return None
        names = [str(x.getPath().getName()) for x in fs.listStatus(p)]
        return names[0] if names else None

    def write(self, name: str, df: DataFrame, *, key: Sequence[str] | None = None, required: Sequence[str] = (),
              lengths: dict[str, int] | None = None, partition_by: Sequence[str] = (), tag: str | None = None) -> DataFrame:
        """Write ``df`` as a new version, check it, then commit it; returns the committed rows."""
        version = new_run_id()
        path = f"{self.table_dir(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        snap = self.spark.read.schema(df.schema).parquet(path)
        if key:
            if breaks_constraints(snap, key, required, lengths):
                raise ConstraintViolation(f"{name} snapshot {version} breaks its constraints; not committed")
        self._commit(name, version, tag)
        return snap

    def write_parts(self, name: str, df: DataFrame, part: Column, touched: Iterable[str] | None = None, *,
                    key: Sequence[str] | None = None, required: Sequence[str] = (), tag: str | None = None) -> DataFrame:
        """Replace the ``touched`` parts of a table (all by default) by the rows of ``df``; returns the whole table.

        ``part`` gives each row's part as a short text and must follow from the
        key, so that checking the new rows checks the table. A touched part
        without rows is gone.
        """
        version = new_run_id()
        path = f"{self.table_dir(name)}/{version}"
        listed = self._listed(name, self.current_version(name)) if touched is not None else None
        parts = dict(listed["parts"]) if listed else {}
        for p in touched or ():
            parts.pop(p, None)
        rows = df.withColumn(PART, part.cast("string"))
        # One task writes a part, so a part is one file.
        rows.repartition(self.spark.sparkContext.defaultParallelism, PART).write.partitionBy(PART).parquet(path)
        new = {p: f"{version}/{PART}={p}" for p in self._written(path)}
        parts.update(new)
        found = {"schema": df.schema.jsonValue(), "parts": parts}
        if key and new and breaks_constraints(self._read_parts(name, found, new), key, required, None):
            raise ConstraintViolation(f"{name} snapshot {version} breaks its constraints; not committed")
        self._commit(name, version, tag, json.dumps(found))
        return self._read_parts(name, found, parts)

    def upsert(self, name: str, stored: DataFrame | None, batch: DataFrame, part: Column, key: Sequence[str], *,
               required: Sequence[str] = (), tag: str | None = None) -> DataFrame:
        """Merge ``batch`` into a table kept in parts, rewriting only parts that the batch has rows for.

        The batch should be stored already, as it is read more than once.
        ``stored`` are the rows to start from where the table does not exist yet.
        """
        version = self.current_version(name)
        listed = self._listed(name, version) if version else None
        if listed is None:
            before = self.read(name) if version else stored
            return self.write_parts(name, keyed_upsert(before, batch, key, broadcast_batch_keys=True), part,
                                    key=key, required=required, tag=tag)
        touched = [r[0] for r in batch.select(part.cast("string")).distinct().collect()]  # as many as parts at most
        before = self._read_parts(name, listed, [p for p in touched if p in listed["parts"]])
        return self.write_parts(name, keyed_upsert(before, batch, key, broadcast_batch_keys=True), part, touched,
                                key=key, required=required, tag=tag)

    def read_parts(self, name: str, parts: Iterable[str]) -> DataFrame | None:
        """Only some parts of the current version of a table kept in parts; None when there is no such table."""
        version = self.current_version(name)
        listed = self._listed(name, version) if version else None
        return None if listed is None else self._read_parts(name, listed, [p for p in parts if p in listed["parts"]])

    def _read_parts(self, name: str, listed: dict, parts: Iterable[str], schema: T.StructType | None = None) -> DataFrame:
        schema = schema or T.StructType.fromJson(listed["schema"])
        paths = [f"{self.table_dir(name)}/{listed['parts'][p]}" for p in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        with listing_parallelism(self.spark, self.spark.sparkContext.defaultParallelism):
            return self.spark.read.schema(schema).parquet(*paths)

    def _written(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        names = [str(s.getPath().getName()) for s in fs.listStatus(p)]
        return [n[len(PART) + 1:] for n in names if n.startswith(f"{PART}=")]

    def _listed(self, name: str, version: str | None) -> dict | None:
        """Where the parts of a version lie, and their schema; None for a table written whole."""
        if version is None:
            return None
        p, fs = self._fs(f"{self.table_dir(name)}/_commits/{version}")
        file = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        finally:
            file.close()
        return json.loads(text) if text else None

    def commit_external(self, name: str, version: str, tag: str | None = None) -> None:
        """Commit a version whose data a caller wrote elsewhere (for example a landed batch)."""
        self._commit(name, version, tag)

    def _create(self, path: str, text: str = "") -> None:
        p, fs = self._fs(path)
        out = fs.create(p, False)
        try:
            out.write(bytearray(text.encode()))
        finally:
            out.close()

    def _commit(self, name: str, version: str, tag: str | None = None, text: str = "") -> None:
        if tag:
            self._create(f"{self.table_dir(name)}/_tags/{version}/{tag}")
        if text:  # a marker must never be seen half-written
            draft = f"{self.table_dir(name)}/_drafts/{version}"
            self._create(draft, text)
            p, fs = self._fs(draft)
            fs.mkdirs(self._Path(f"{self.table_dir(name)}/_commits"))
            if not fs.rename(p, self._Path(f"{self.table_dir(name)}/_commits/{version}")):
                raise OSError(f"{name} snapshot {version} could not be committed")
        else:
            self._create(f"{self.table_dir(name)}/_commits/{version}")

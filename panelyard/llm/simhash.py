"""SimHash near-duplicates found through shared fingerprint blocks.

A fingerprint has 64 bits. Cut into ``distance + 3`` blocks, two fingerprints
at most ``distance`` bits apart agree on at least three whole blocks. So every
choice of three blocks is a join key, and only fingerprints that share a key
are compared bit by bit. Equal fingerprints are one node throughout, however
many documents carry them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.llm.common import read, written
from panelyard.llm.graph import connected_components

#: Distinct fingerprints under one key that are compared directly; keys with more are split further.
LARGE_KEY = 4096
#: Tasks over which the documents of one fingerprint are spread when they get their group.
SHARES = 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased and words are split at ASCII white space. A text of fewer
    words than ``shingle`` is one shingle; one without words has fingerprint 0.
    A bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], ">u8")
    count = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        count += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * count > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and ``fp`` (signed 64-bit) of every document."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle) for t in b.column(1)), np.int64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(fps)], names=["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        each, "id long, fp long")


def block_masks(bits: int, blocks: int, kept: int, within: int = -1) -> list[int]:
    """Bit masks of every choice of ``kept`` of ``blocks`` runs over the set bits of ``within``, as signed 64-bit."""
    places = [i for i in range(64) if within >> i & 1]
    cuts = [round(i * bits / blocks) for i in range(blocks + 1)]
    runs = [sum(1 << p for p in places[a:b]) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (sum(c) for c in combinations(runs, kept))]


def _keys(fps: DataFrame, masks: list[int]) -> DataFrame:
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)))
    return fps.select("fp", F.inline(keys))


def near_links(fps: DataFrame, distance: int = 3, large_key: int = LARGE_KEY) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints reachable by steps of at most ``distance`` bits.

    ``fps`` holds distinct fingerprints in column ``fp``. Under each key only as
    many links are returned as are needed to connect what lies within reach, so
    their number does not grow with the square of a group. Keys shared by more
    than ``large_key`` fingerprints are split: the bits outside their three blocks
    are cut into blocks again, which leaves few enough fingerprints per key
    to compare at any input size.
    """
    masks = block_masks(64, distance + 3, 3)
    keys = _keys(fps, masks)
    large = written(keys.groupBy("choice", "key").agg(F.count("*").alias("n")).where(F.col("n") > large_key)
                    .select("choice", "key"), "large-keys")
    links = keys.join(large, ["choice", "key"], "left_anti").select("choice", F.lit(0).alias("finer"), "key", "fp")
    if large.take(1):
        crowded = keys.join(large, ["choice", "key"]).select("choice", "fp")
        finer = F.create_map(*(x for i, m in enumerate(masks) for x in (F.lit(i), F.array(*(
            F.lit(m | k) for k in block_masks(64 - m.bit_count() if m >= 0 else 64 - (m + (1 << 64)).bit_count(),
                                              distance + 5, 5, ~m))))))
        links = links.union(crowded.select("choice", "fp", F.posexplode(finer[F.col("choice")]))
                            .select("choice", (F.col("pos") + 1).alias("finer"),
                                    F.col("fp").bitwiseAND(F.col("col")).alias("key"), "fp"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in batches:
            rows = np.stack([b.column(i).to_numpy().astype(np.int64) for i in range(4)])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            last = np.flatnonzero((rows[:3] != rows[:3, -1:]).any(axis=0))
            cut = last[-1] + 1 if len(last) else 0
            held = rows[:, cut:]
            yield _within_keys(rows[:, :cut], distance)
        if held is not None:
            yield _within_keys(held, distance)

    return (links.repartition("choice", "finer", "key").sortWithinPartitions("choice", "finer", "key", "fp")
            .mapInArrow(compare, "a long, b long").distinct())


def _within_keys(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    """Spanning links of each run of equal keys (rows 0 to 2) over its fingerprints (row 3)."""
    fp = rows[3].view(np.uint64)
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)
    start = np.flatnonzero(new)
    size = np.diff(np.append(start, rows.shape[1]))
    pairs = start[size == 2]
    near = pairs[np.bitwise_count(fp[pairs] ^ fp[pairs + 1]) <= distance]
    a, b = [fp[near]], [fp[near + 1]]
    for s, n in zip(start[size > 2], size[size > 2]):
        rest = fp[s:s + n]
        while len(rest):
            front, rest = [rest[0]], rest[1:]
            while front and len(rest):
                at = front.pop()
                close = np.bitwise_count(rest ^ at) <= distance
                found = rest[close]
                a.append(np.full(len(found), at))
                b.append(found)
                front.extend(found)
                rest = rest[~close]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable by links, a document's own if it
    has none. Texts without words share fingerprint 0 and are linked like others.
    """
    marked = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    classes = written(marked.groupBy("fp").agg(F.min("id").alias("first")), "fingerprint-classes")
    nodes = connected_components(near_links(classes.select("fp"), distance), "a", "b")
    linked = classes.join(nodes, classes.fp == nodes.node).select("fp", "first", "component")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    found = classes.join(linked.join(lowest, "component").select("fp", "lowest"), "fp", "left").select(
        "fp", F.coalesce("lowest", "first").alias("component_id"))
    dealt = found.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))  # many documents may have one fingerprint
    return marked.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int")).join(dealt, ["fp", "share"]).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents: three-word shingles, at most three differing bits."""
    return near_duplicates(read(spark, base_dir, "documents"))

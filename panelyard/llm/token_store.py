"""Token ids stored as patched frame-of-reference blocks.

A corpus becomes a folder of Parquet files whose rows are *segments*: runs of
whole documents in ascending id order. A segment holds its ids in blocks of
``BLOCK`` values. Each block stores its minimum, then every value's distance
from it in a fixed number of bits; that width fits ``COVERED`` of the
corpus-typical distances, and the few larger ones go to an exception list. The
start of every block is indexed, so any document can be read without decoding
the ones before it.

Bytes of a segment, little-endian::

    u32 number of values, u32 number of blocks
    per block: u32 minimum, u8 width
    per block: u32 first byte of its packed values, u32 first exception
    u32 number of exceptions; per exception u32 position in the segment; per exception u32 value
    packed values, most significant bit first, each block filled up to whole bytes

The files are written by Spark's committed Parquet output, so retried or
repeated tasks leave no partial or double segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.llm.common import parts_before, read
from panelyard.llm.tokens import encoder_for, pack_ids, tokenizer_path
from panelyard.session import fresh_dir

BLOCK = 256
COVERED = 0.95
SEGMENT_TOKENS = 1 << 19
STORED = "part int, part_start long, doc_ids binary, doc_tokens binary, n_tokens long, data binary"


def pack_blocks(values: np.ndarray) -> bytes:
    """Unsigned 32-bit values as one segment; an empty array gives a segment without blocks."""
    n = len(values)
    blocks = -(-n // BLOCK)
    padded = np.full(blocks * BLOCK, values[-1] if n else 0, np.uint32)
    padded[:n] = values
    grid = padded.reshape(blocks, BLOCK)
    lowest = grid.min(axis=1) if n else np.zeros(0, np.uint32)
    rest = grid - lowest[:, None]
    typical = np.partition(rest, int(COVERED * (BLOCK - 1)), axis=1)[:, int(COVERED * (BLOCK - 1))] if n else lowest
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    odd = rest >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    where = np.flatnonzero(odd.ravel()).astype("<u4")
    exceptions = rest.ravel()[where].astype("<u4")
    rest[odd] = 0
    packed = np.zeros(blocks, object)
    for w in np.unique(width):  # at most 33 widths
        rows = np.flatnonzero(width == w)
        bits = np.unpackbits(rest[rows].astype(">u4").view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2)[:, :, 32 - w:]
        for r, x in zip(rows, np.packbits(bits.reshape(len(rows), -1), axis=1)):
            packed[r] = x.tobytes()
    size = width.astype(np.int64) * (BLOCK // 8)
    index = np.empty((blocks, 2), "<u4")
    index[:, 0] = np.cumsum(size) - size
    index[:, 1] = np.searchsorted(where, np.arange(blocks) * BLOCK)
    head = np.zeros(blocks, np.dtype([("low", "<u4"), ("width", "u1")]))
    head["low"], head["width"] = lowest, width
    return b"".join([np.array([n, blocks], "<u4").tobytes(), head.tobytes(), index.tobytes(),
                     np.array([len(where)], "<u4").tobytes(), where.tobytes(), exceptions.tobytes(), *packed])


def unpack_blocks(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The values ``start`` to ``stop`` of a segment, decoding only their blocks."""
    n, blocks = np.frombuffer(data, "<u4", 2)
    stop = int(n) if stop is None else min(stop, int(n))
    if stop <= start:
        return np.zeros(0, np.uint32)
    at = 8
    head = np.frombuffer(data, np.dtype([("low", "<u4"), ("width", "u1")]), blocks, at)
    at += head.nbytes
    index = np.frombuffer(data, "<u4", 2 * blocks, at).reshape(blocks, 2)
    at += index.nbytes
    count = int(np.frombuffer(data, "<u4", 1, at)[0])
    where = np.frombuffer(data, "<u4", count, at + 4)
    exceptions = np.frombuffer(data, "<u4", count, at + 4 + where.nbytes)
    body = np.frombuffer(data, np.uint8, offset=at + 4 + 2 * where.nbytes)
    first, last = start // BLOCK, -(-stop // BLOCK)
    width = head["width"][first:last]
    out = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        size = int(w) * (BLOCK // 8)
        raw = body[index[first + rows, 0].astype(np.int64)[:, None] + np.arange(size)]
        bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
        bits[:, :, 32 - w:] = np.unpackbits(raw, axis=1).reshape(len(rows), BLOCK, w)
        out[rows] = np.packbits(bits, axis=2).view(">u4")[:, :, 0]
    lo, hi = index[first, 1], index[last, 1] if last < blocks else count
    out.ravel()[where[lo:hi].astype(np.int64) - first * BLOCK] = exceptions[lo:hi]
    out += head["low"][first:last, None]
    return out.ravel()[start - first * BLOCK: stop - first * BLOCK]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every text and write the corpus as segments under ``path``, in ascending id order.

    ``end_id`` closes each document. A null or empty text is a document of that
    one id. Ids are expected to be unique and not null.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(tokenizer), pack_ids([end_id])
        part, done, ids, parts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            nonlocal done
            lengths = np.array([len(x) // 4 for x in parts], "<i8")
            n = int(lengths.sum())
            row = [[part], [done], [np.array(ids, "<i8").tobytes()], [lengths.tobytes()], [n],
                   [pack_blocks(np.frombuffer(b"".join(parts), "<u4"))]]
            done += n
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, (
                pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.binary()))],
                names=["part", "part_start", "doc_ids", "doc_tokens", "n_tokens", "data"])

        for b in batches:
            for doc, text in zip(b.column(0).to_pylist(), b.column(1)):
                ids.append(doc)
                parts.append(encoder(text.as_py()) + end)
                held += len(parts[-1]) // 4
                if held >= SEGMENT_TOKENS:
                    yield segment()
                    ids, parts, held = [], [], 0
        if ids:
            yield segment()
        encoder.rest()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
     .repartitionByRange(n, "id").sortWithinPartitions("id").mapInArrow(encode, STORED).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it), ``ids`` (little-endian u32)."""
    stored = spark.read.schema(STORED).parquet(path)
    before = parts_before(stored.groupBy("part").agg(F.sum("n_tokens").alias("n")), "part", {"n": "before"})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, docs, lengths, data in zip(*(b.column(k).to_pylist() for k in range(4))):
                raw = unpack_blocks(data).astype("<u4").tobytes()
                n = np.frombuffer(lengths, "<i8")
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.frombuffer(docs, "<i8")), pa.array(start + ends - n),
                     pa.array([raw[4 * (e - k): 4 * e] for e, k in zip(ends, n)], pa.binary())],
                    names=["doc_id", "start", "ids"])

    return (stored.join(F.broadcast(before), "part")  # one row per written file partition
            .select((F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "doc_tokens", "data")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))


def encoded_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode the stored documents, read the files back and summarise each document's ids.

    Columns: ``doc_id``, ``start`` (position of its first id in the corpus),
    ``n_tokens`` (its closing id included) and ``ids_crc32`` (checksum of its ids
    as little-endian unsigned 32-bit integers).
    """
    path = fresh_dir(spark, "token-store")
    write_tokens(read(spark, base_dir, "documents"), path, tokenizer_path(), end_id=2)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))

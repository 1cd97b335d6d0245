"""Packing documents into fixed-length token sequences by patterns of lengths.

Only lengths matter for packing, and there are at most ``limit`` of them. So the
plan is made on the histogram of piece lengths, whose size does not depend on
the corpus: patterns of a few lengths that fill a sequence are enumerated,
non-negative least squares fits how often each should repeat, the counts are
rounded so that their sums hold, and what is left is packed best-fit, still by
length and count.
The plan then tells each piece its place from its length and its rank among
the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyard.llm.common import read, written
from panelyard.llm.tokens import encoder_for, pack_ids, tokenizer_path

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, part int, rank_here long")


def length_patterns(counts: np.ndarray, per_length: int = 24) -> np.ndarray:
    """Patterns of up to four lengths that fill a sequence exactly, rows padded with 0.

    ``counts[n]`` is the number of pieces of length ``n``; the last index is the
    sequence length. For every length that occurs, partners are drawn from the
    lengths that occur, the frequent ones more often, so that each length has
    about ``per_length`` patterns of each size. The draw is seeded.
    """
    limit = len(counts) - 1
    have = np.flatnonzero(counts[:limit])
    have = have[have > 0]
    if not len(have):
        return np.zeros((0, 4), np.int64)
    rng = np.random.default_rng(0)
    weight = counts[have] / counts[have].sum()
    first = np.repeat(have, per_length)
    found = [np.stack([have, limit - have, 0 * have, 0 * have], axis=1)]
    for others in (1, 2):
        drawn = rng.choice(have, (len(first), others), p=weight)
        last = limit - first - drawn.sum(axis=1)
        rows = np.zeros((len(first), 4), np.int64)
        rows[:, 0], rows[:, 1:1 + others], rows[:, 3] = first, drawn, last
        found.append(rows[last > 0])
    rows = np.concatenate(found)
    rows = rows[((rows == 0) | (counts[rows] > 0)).all(axis=1)]
    return np.unique(-np.sort(-rows, axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeats whose summed patterns come closest to ``counts`` (accelerated projected gradient)."""
    target = counts.astype(np.float64).copy()
    target[0] = 0
    size = len(target)

    def used(x: np.ndarray) -> np.ndarray:
        total = np.bincount(patterns.ravel(), np.repeat(x, patterns.shape[1]), size)
        total[0] = 0
        return total

    per_length = np.maximum(np.bincount(patterns.ravel(), minlength=size), 1)
    rate = 1 / (patterns.shape[1] * per_length[1:].max(initial=1))  # below 1 / the largest squared singular value
    x = y = np.zeros(len(patterns))
    t = 1.0
    for _ in range(steps):
        miss = used(y) - target
        new = np.maximum(0, y - rate * miss[patterns].sum(axis=1))
        t, old = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
        x, y = new, new + (old - 1) / t * (new - x)
    return x


def whole_repeats(patterns: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Repeats as whole numbers, whose running sums over the sorted patterns stay those of ``repeats``.

    Least squares spreads a length over many patterns, each repeated less than
    once. Rounded on their own they would all vanish; patterns with the same
    longest lengths are neighbours here and share their fractions.
    """
    order = np.lexsort(patterns.T[::-1])[::-1]
    whole = np.zeros(len(repeats), np.int64)
    whole[order] = np.diff(np.floor(np.cumsum(repeats[order]) + 1e-9), prepend=0)
    return whole


def packing_plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences to build, as ``(lengths, repeats)``; together they use every counted piece once."""
    limit = len(counts) - 1
    left = counts.astype(np.int64).copy()
    left[0] = 0
    plan = [((limit,), int(left[limit]))] if left[limit] else []
    left[limit] = 0
    patterns = length_patterns(left)
    repeats = whole_repeats(patterns, fit_repeats(patterns, left))
    for i in np.argsort(-repeats, kind="stable"):
        lengths, need = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        n = int(min(repeats[i], (left[lengths] // need).min())) if len(lengths) else 0
        if n > 0:
            plan.append((tuple(int(v) for v in patterns[i] if v), n))
            left[lengths] -= n * need
    return plan + best_fit(left)


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on a histogram: equal sequences are filled together, so the work depends on lengths only."""
    limit = len(counts) - 1
    open_: dict[int, list[list]] = defaultdict(list)  # free tokens -> [lengths, repeats]
    for length in range(limit, 0, -1):
        need = int(counts[length])
        for free in range(length, limit):
            while need and open_.get(free):
                held = open_[free][-1]
                n = min(need, held[1])
                held[1] -= n
                if not held[1]:
                    open_[free].pop()
                open_[free - length].append([held[0] + (length,), n])
                need -= n
            if not need:
                break
        each = limit // length
        for size, n in ((each, need // each), (need % each, 1)):
            if size and n:
                open_[limit - size * length].append([(length,) * size, n])
    return [(lengths, n) for held in open_.values() for lengths, n in held]


class Places:
    """Where each piece goes: looked up by its length and its rank among pieces of that length."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        taken: dict[int, int] = defaultdict(int)
        rows, sequence = defaultdict(list), 0
        for lengths, n in plan:
            offset = 0
            for length in lengths:
                rows[length].append((taken[length], sequence, offset))
                taken[length] += n
                offset += length
            sequence += n
        self.by_length = {k: np.array(v, np.int64) for k, v in rows.items()}
        self.sequences = sequence

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sequence, offset = np.empty(len(length), np.int64), np.empty(len(length), np.int64)
        order = np.argsort(length, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
            first, seq, off = self.by_length[int(length[rows[0]])].T
            at = np.searchsorted(first, rank[rows], side="right") - 1
            sequence[rows], offset[rows] = seq[at] + rank[rows] - first[at], off[at]
        return sequence, offset


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, limit: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Encode documents and pack them into as few sequences of at most ``limit`` ids as it can.

    Each document is closed by ``end_id``; a null or empty text is that one id.
    Documents longer than ``limit`` are cut into pieces of that length, the last
    may be shorter; nothing else is cut. One row per piece: ``doc_id``, ``piece``,
    ``start`` (its first id's place in the document), ``length``, ``ids_crc32``,
    ``ids`` (little-endian u32), ``sequence_id`` and ``offset`` (its place in the
    sequence). An empty table gives no rows.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, part = encoder_for(tokenizer), pack_ids([end_id]), TaskContext.get().partitionId()
        seen = np.zeros(limit + 1, np.int64)
        for b in batches:
            for lo in range(0, b.num_rows, 1000):
                rows = []
                for doc, text in zip(b.column(0)[lo:lo + 1000].to_pylist(), b.column(1)[lo:lo + 1000]):
                    ids = encoder(text.as_py()) + end
                    for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                        own = ids[at: at + 4 * limit]
                        n = len(own) // 4
                        rows.append((doc, piece, at // 4, n, zlib.crc32(own), own, part, int(seen[n])))
                        seen[n] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                                                                pa.binary(), pa.int32(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "ids", "part", "rank_here"])
        encoder.rest()

    pieces = written(docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(cut, PIECES), "pieces")
    here = written(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    counts = np.zeros(limit + 1, np.int64)
    for length, n in here.groupBy("length").agg(F.sum("n")).collect():  # at most ``limit`` rows
        counts[length] = n
    places = Places(packing_plan(counts))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = here.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.schema.names.index
            sequence, offset = places.find(b.column(at("length")).to_numpy(), b.column(at("rank")).to_numpy())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(sequence), pa.array(offset)],
                                             names=["doc_id", "piece", "sequence_id", "offset"])

    placed = (pieces.select("doc_id", "piece", "length", "part", "rank_here").join(ranks, ["length", "part"])
              .select("doc_id", "piece", "length", (F.col("earlier") + F.col("rank_here")).alias("rank"))
              .mapInArrow(place, "doc_id long, piece int, sequence_id long, offset long"))
    return pieces.drop("part", "rank_here").join(placed, ["doc_id", "piece"])


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored documents packed into sequences of at most 2,048 ids, one row per piece."""
    return _digest(pack_documents(read(spark, base_dir, "documents"), tokenizer_path(), end_id=0))


def _digest(packed: DataFrame) -> DataFrame:
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")

"""Compressing vectors to a few codebook indexes, one per part of the vector.

Components become integers, vectors are cut into equal parts, and each part
position gets a codebook by Lloyd's rounds in exact integer arithmetic. The
parts live in a table bucketed by the codebook entry they belong to. An entry's
owners sum the parts that live with them, and only parts that change entry
travel in the next shuffle: a move is appended as one part less at the old
entry and one more at the new. Parts that stay are never written or shuffled
again. Equal parts are one row with a count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.llm.common import read
from panelyard.session import fresh_dir, new_run_id

#: Components are multiplied by this before they are rounded down.
SCALE = 4096
#: Integer components beyond this would let squared distances overflow 64 bits.
LARGEST = 2 ** 27

HOME = ("position", "entry", "salt")
MEMBERS = "position int, entry int, salt int, part binary, copies long"


def integer_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of an Arrow list column that can be coded, and their integer components.

    Left out: null and empty vectors and those with a null, non-finite or
    overlong component. The others must have one length.
    """
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths)
    width = int(lengths[rows[0]]) if len(rows) else 0
    if (lengths[rows] != width).any():
        raise ValueError("vectors differ in length")
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null components become nan
    x = np.floor(SCALE * flat).reshape(len(rows), width)
    good = (np.abs(x) <= LARGEST).all(axis=1)
    return rows[good], x[good].astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry by squared distance for each part (ties to the lower), and that distance."""
    distance = np.stack([((parts - e) ** 2).sum(axis=1) for e in entries], axis=1)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(parts)), best]


def _members(position: int, entry: np.ndarray, salt: np.ndarray, part: list[bytes], copies: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(entry), position, np.int32)), pa.array(entry.astype(np.int32)), pa.array(salt.astype(np.int32)),
         pa.array(part, pa.binary()), pa.array(copies.astype(np.int64))], names=[*HOME, "part", "copies"])


def _first_members(vectors: DataFrame, codebooks: np.ndarray, salts: int) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = integer_vectors(b.column(0))[1]
            if not len(x):
                continue
            for position, part in enumerate(np.split(x, len(codebooks), axis=1)):
                part, copies = np.unique(part, axis=0, return_counts=True)
                # Equal parts share a salt, so that copies from different batches meet.
                salt = (part * np.arange(1, 2 * part.shape[1], 2)).sum(axis=1) % salts
                yield _members(position, nearest(part, codebooks[position])[0], salt, [p.tobytes() for p in part], copies)

    return vectors.mapInArrow(assign, MEMBERS)


def _moves(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """For each part whose nearest entry has changed, a row that takes it from its old entry and one that adds it to the new."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            position, entry, salt, copies = (b.column(i).to_numpy() for i in (0, 1, 2, 4))
            for p in np.unique(position):
                rows = np.flatnonzero(position == p)
                raw = [b.column(3)[int(i)].as_py() for i in rows]
                new = nearest(np.frombuffer(b"".join(raw), np.int64).reshape(len(rows), -1), codebooks[p])[0]
                gone = np.flatnonzero(new != entry[rows])
                raw, rows, new = [raw[i] for i in gone], rows[gone], new[gone]
                yield _members(p, entry[rows], salt[rows], raw, -copies[rows])
                yield _members(p, new, salt[rows], raw, copies[rows])

    living = members.groupBy(*HOME, "part").agg(F.sum("copies").alias("copies")).where("copies != 0")
    return living.mapInArrow(compare, MEMBERS)


def _owners_sums(members: DataFrame) -> DataFrame:
    """Count and componentwise sums of the parts of each entry, added up by their owners first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for b in batches:
            key = b.column(0).to_numpy() * (1 << 16) + b.column(1).to_numpy()
            copies = b.column(3).to_numpy()[:, None]
            parts = np.frombuffer(b"".join(b.column(2).to_pylist()), np.int64).reshape(b.num_rows, -1) if b.num_rows else copies
            for k in np.unique(key):
                own = key == k
                total = np.concatenate([copies[own].sum(axis=0), (copies[own] * parts[own]).sum(axis=0)])
                sums[divmod(int(k), 1 << 16)] = sums.get(divmod(int(k), 1 << 16), 0) + total
        rows = [(p, e, i, int(v)) for (p, e), total in sums.items() for i, v in enumerate(total)]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else ([],) * 4, (pa.int32(), pa.int32(), pa.int32(), pa.int64()))],
            names=["position", "entry", "at", "total"])

    return (members.select("position", "entry", "part", "copies").mapInArrow(add, "position int, entry int, at int, total long")
            .groupBy("position", "entry", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))


def fit_codebooks(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8, entries: int = 16,
                  rounds: int = 6) -> np.ndarray:
    """Codebooks as integers, shaped (part, entry, component).

    They start from the vectors of the smallest ids; with fewer vectors than
    ``entries`` there are fewer entries, with none the array is empty. An entry
    that no part is nearest to stays as it was.
    """
    spark = df.sparkSession
    vectors = df.select(F.col(vector_col).alias("v"))

    def codable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, x = integer_vectors(b.column(1))
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(rows)), pa.array(x.tolist(), pa.list_(pa.int64()))],
                                             names=["id", "x"])

    first = (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
             .mapInArrow(codable, "id long, x array<long>").orderBy("id", "x").limit(entries).collect())
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.stack(np.split(np.array([r.x for r in first], np.int64), parts, axis=1))

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    name, path = f"part_members_{new_run_id().replace('-', '_')}", fresh_dir(spark, "part-members")

    def settle(rows: DataFrame) -> DataFrame:
        """Sends parts to the owners of their entry and returns all members."""
        (rows.repartition(buckets, *HOME).write.mode("append").option("path", path).bucketBy(buckets, *HOME)
         .format("parquet").saveAsTable(name))
        return spark.table(name)

    members = settle(_first_members(vectors, codebooks, salts=buckets))
    for done in range(1, rounds + 1):
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), object)
        for r in _owners_sums(members).collect():  # one number per component of the codebooks
            sums[r.position, r.entry, r["at"]] = int(r.total)
        used = sums[:, :, 0] > 0
        codebooks = codebooks.copy()
        codebooks[used] = (sums[used][:, 1:] // sums[used][:, :1]).astype(np.int64)
        if done < rounds:
            members = settle(_moves(members, codebooks))
    spark.sql(f"DROP TABLE {name}")  # only the name: the files belong to the shared folder
    return codebooks


def encode_vectors(df: DataFrame, codebooks: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``id``, ``label``, ``code`` (one byte per part) and ``error``, the squared distance summed over parts.

    Vectors that cannot be coded have no row. Repeated ids keep a row each.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows, x = integer_vectors(b.column(2))
            if len(rows):
                found = [nearest(part, entries) for part, entries in zip(np.split(x, len(codebooks), axis=1), codebooks)]
                code, error = np.stack([i for i, _ in found], axis=1).astype(np.uint8), sum(d for _, d in found)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(rows)), b.column(1).take(pa.array(rows)), pa.array([c.tobytes() for c in code]),
                     pa.array(error)], names=["id", "label", "code", "error"])

    chosen = df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    label = chosen.schema["label"].dataType.simpleString()
    return chosen.mapInArrow(encode, f"id long, label {label}, code binary, error long")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(coded: DataFrame, shares: int = 16) -> DataFrame:
    """Adds ``label_error``, the errors summed over equal labels (nulls together).

    The sums are small and mostly broadcast. Where they are not, each label's
    vectors spread over ``shares`` tasks.
    """
    share = F.pmod(F.xxhash64("id"), F.lit(shares))
    sums = (coded.groupBy("label").agg(F.sum("error").alias("label_error"))
            .select(F.col("label").alias("_label"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("_share")))
    return (coded.withColumn("share", share).join(sums, F.col("label").eqNullSafe(F.col("_label")) & (F.col("share") == F.col("_share")))
            .drop("share", "_share", "_label"))


def coded_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored embeddings as eight codebook indexes each, with the error this leaves."""
    df = read(spark, base_dir, "embeddings")
    codebooks = fit_codebooks(df)
    return with_label_error(encode_vectors(df, codebooks)).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))

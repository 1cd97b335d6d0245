"""Near-duplicate vectors by neighbour descent.

A neighbour graph starts from vectors that lie close in sorted random
projections, and is refined by comparing the neighbours of each vector with one
another. Lists that are full of links above the threshold are enlarged from
round to round. The search is repeated from new projections, each vector then
listing its closest neighbours outside the group it is connected with apart from
those inside, so that many close copies do not hide a weaker link to another
group. It ends when it connects nothing more and an exhaustive search for sampled
vectors confirms its recall.
What the graph connects is then compared exactly, in blocks of bounded size.
Equal vectors are one node throughout, however many rows carry them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyard.llm.common import grouped, read, written
from panelyard.llm.graph import connected_components

NEIGHBOURS = 6
PROJECTIONS = 6
ROUNDS = 2
#: Half-precision cosines this far below the threshold are still compared exactly.
SLACK = 0.004
#: Vectors of one block of the exact comparison.
BLOCK = 1024
AUDITED = 1000
TARGET_RECALL = 0.97
#: Tasks over which the rows of one vector are spread.
SHARES = 16


def unit_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``label``, ``unit`` (float64) and ``half`` (float16) of vectors that can be compared.

    Rows with a null label or vector, a null or non-finite component, or length zero are left out.
    """
    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for i, label, v in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                x = np.array(v.as_py(), dtype=np.float64)  # null components become nan
                top = np.abs(x).max(initial=0)
                if np.isfinite(top) and top > 0:
                    x = x / top
                    x /= np.sqrt(x @ x)
                    rows.append((i, label, x.tobytes(), x.astype(np.float16).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ([],) * 4, (pa.int64(), pa.string(), pa.binary(), pa.binary()))],
                names=["id", "label", "unit", "half"])

    return (df.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                      F.col(vector_col).alias("v")).where("label is not null and v is not null and size(v) > 0")
            .mapInArrow(scale, "id long, label string, unit binary, half binary"))


def _matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.stack([np.frombuffer(v, dtype) for v in column.to_pylist()])


def _edges(a: np.ndarray, b: np.ndarray, sim: np.ndarray, inside: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(sim.astype(np.float32)), pa.array(inside)],
                                      names=["a", "b", "sim", "inside"])


#: ``inside`` tells that both ends belong to one group already.
EDGES = "a long, b long, sim float, inside boolean"


def projected_neighbours(vectors: DataFrame, seed: int) -> DataFrame:
    """Edges between vectors of one label that are close in the order of random projection signs."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for b in batches:
            halves = b.column(2).to_pylist()
            size = np.array([len(h) // 2 for h in halves])
            code = np.zeros((PROJECTIONS, b.num_rows), np.int64)
            for d in np.unique(size):  # vectors of different lengths are never compared
                rows = np.flatnonzero(size == d)
                if d not in planes:
                    planes[d] = np.random.default_rng(seed).standard_normal((int(d), PROJECTIONS * 48))
                x = np.stack([np.frombuffer(halves[i], np.float16) for i in rows]).astype(np.float64)
                bits = (x @ planes[d] > 0).reshape(len(rows), PROJECTIONS, 48)
                code[:, rows] = (bits @ (1 << np.arange(48)[::-1])).T
            for t in range(PROJECTIONS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(b.num_rows, t, np.int32)), b.column(1), pa.array(size), pa.array(code[t]), b.column(0),
                     b.column(2), b.column(3)], names=["projection", "label", "size", "code", "id", "half", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for b in batches:
            t = pa.Table.from_batches([b] if before is None else [before, b])
            t = t.combine_chunks()
            if t.num_rows > NEIGHBOURS:
                before = t.slice(t.num_rows - NEIGHBOURS).to_batches()[0]
            ids, home = t["id"].to_numpy(), t["home"].to_numpy()
            group = list(zip(*(t[c].to_pylist() for c in ("projection", "label", "size"))))
            new = np.cumsum([0, *(x != y for x, y in zip(group, group[1:]))]) if group else np.zeros(0, int)
            for run in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(new)) + 1):
                if len(run) < 2:
                    continue
                x = _matrix(t["half"].slice(int(run[0]), len(run)), np.float16).astype(np.float32)
                for lag in range(1, min(NEIGHBOURS + 1, len(run))):
                    sim = (x[lag:] * x[:-lag]).sum(axis=1)
                    a, c = ids[run[lag:]], ids[run[:-lag]]
                    inside = home[run[lag:]] == home[run[:-lag]]
                    yield _edges(*(np.concatenate(pair) for pair in ((a, c), (c, a), (sim, sim), (inside, inside))))

    order = ["projection", "label", "size", "code", "id"]
    n = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (vectors.select("id", "label", "half", "home")
            .mapInArrow(project, "projection int, label string, size long, code long, id long, half binary, home long")
            .repartitionByRange(n, *order).sortWithinPartitions(*order).mapInArrow(compare, EDGES))


def best_lists(edges: DataFrame, threshold: float, width: int) -> DataFrame:
    """The ``NEIGHBOURS`` closest of each vector inside its group, and as many outside.

    A list full of links above the threshold grows to ``width``.
    """
    best = Window.partitionBy("a", "inside").orderBy(F.desc("sim"), "b")
    return (edges.groupBy("a", "b", "inside").agg(F.max("sim").alias("sim")).select("a", "b", "sim", "inside").withColumn("rank", F.row_number().over(best))
            .where((F.col("rank") <= NEIGHBOURS) | ((F.col("rank") <= width) & (F.col("sim") >= threshold))).drop("rank"))


def neighbours_of_neighbours(vectors: DataFrame, lists: DataFrame) -> DataFrame:
    """Edges found by comparing the vectors that are listed with, or list, the same vector.

    Only edges that would enter a vector's list are returned. The vectors
    around a much-listed one are split into groups of about 64.
    """
    around = lists.select(F.col("a").alias("centre"), F.col("b").alias("id")).union(lists.select("b", "a")).distinct()
    groups = around.groupBy("centre").agg(F.ceil(F.count("*") / 64).alias("groups"))
    worst = lists.groupBy("a").agg(*(F.coalesce(F.min(F.when(side, F.col("sim"))), F.lit(-2.0)).cast("float").alias(name)
                                     for side, name in ((F.col("inside"), "worst_inside"), (~F.col("inside"), "worst_outside"))))
    rows = (around.join(groups, "centre").withColumn("part", F.pmod(F.xxhash64("id", "centre"), "groups"))
            .join(vectors.select("id", "half", "home").join(worst, F.col("id") == F.col("a")), "id")
            .select("centre", "part", "id", "worst_inside", "worst_outside", "half", "home"))

    def compare(t: pa.Table) -> Iterator[pa.RecordBatch]:
        if t.num_rows > 1:
            x, ids, home = _matrix(t["half"], np.float16).astype(np.float32), t["id"].to_numpy(), t["home"].to_numpy()
            inside = home[:, None] == home[None, :]
            sim = x @ x.T
            np.fill_diagonal(sim, -2)
            i, j = np.nonzero(sim > np.where(inside, t["worst_inside"].to_numpy()[:, None], t["worst_outside"].to_numpy()[:, None]))
            yield _edges(ids[i], ids[j], sim[i, j], inside[i, j])

    return (rows.repartition("centre", "part").sortWithinPartitions("centre", "part")
            .mapInArrow(_merged(grouped(2, compare)), EDGES))


def _merged(task: Callable) -> Callable:
    """Joins the many small results of a task into larger batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for b in task(batches):
            held.append(b)
            n += b.num_rows
            if n >= 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, n = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return run


def exact_links(vectors: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Links within each group of ``groups`` (``node``, ``component``), compared in double precision.

    A group is dealt into blocks of about ``BLOCK`` vectors and each pair of blocks
    is one unit of work. A vector counts as many links as it has ``copies``.
    Per vector and unit: ``id``, ``n`` (links found) and ``near``,
    the vectors it is tied to so that all links' ends stay connected.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    rows = (groups.join(sizes, "component").join(vectors.select("id", "unit", "copies"), F.col("node") == F.col("id"))
            .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    rows = rows.select("component", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"),
                       "own", "id", "unit", "copies")

    def compare(t: pa.Table) -> Iterator[pa.RecordBatch]:
        x, ids, own = _matrix(t["unit"], np.float64), t["id"].to_numpy(), t["own"].to_numpy()
        linked = x @ x.T >= threshold
        np.fill_diagonal(linked, False)
        if t["lo"][0].as_py() != t["hi"][0].as_py():  # links inside a block belong to that block's own unit
            linked &= own[:, None] != own[None, :]
        near: list[list[int]] = [[] for _ in ids]
        fresh = np.ones(len(ids), bool)
        for root in range(len(ids)):
            front = [root] if fresh[root] else []
            fresh[root] = False
            while front:
                at = front.pop()
                found = np.flatnonzero(linked[at] & fresh)
                fresh[found] = False
                near[at] = ids[found].tolist()
                front.extend(found)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked @ t["copies"].to_numpy()), pa.array(near, pa.list_(pa.int64()))],
                                         names=["id", "n", "near"])

    return (rows.repartition("component", "lo", "hi").sortWithinPartitions("component", "lo", "hi")
            .mapInArrow(_merged(grouped(3, compare)), "id long, n long, near array<long>"))


def audit(vectors: DataFrame, groups: DataFrame, threshold: float) -> float:
    """The share of up to ``AUDITED`` sampled vectors with links that ``groups`` connects with all they link to."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(AUDITED).select("id", "label", "unit").collect()
    by_kind: dict = {}
    for i, label, unit in sample:
        by_kind.setdefault((label, len(unit)), []).append((i, unit))
    asked = {k: (np.array([i for i, _ in v]), np.stack([np.frombuffer(u, np.float64) for _, u in v]))
             for k, v in by_kind.items()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            a, c = [], []
            for i, label, unit in zip(*(b.column(k).to_pylist() for k in range(3))):
                if (label, len(unit)) in asked:
                    ids, x = asked[label, len(unit)]
                    hit = ids[(x @ np.frombuffer(unit, np.float64) >= threshold) & (ids != i)]
                    a.extend([i] * len(hit))
                    c.extend(hit.tolist())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(c, pa.int64())], names=["a", "b"])

    true = vectors.select("id", "label", "unit").mapInArrow(search, "a long, b long")
    ends = groups.select("node", "component")
    found = (true.join(ends.toDF("a", "of_a"), "a", "left").join(ends.toDF("b", "of_b"), "b", "left")
             .groupBy("b").agg(F.every(F.coalesce(F.col("of_a") == F.col("of_b"), F.lit(False))).alias("whole"))
             .agg(F.count("*"), F.count_if("whole")).first())
    return found[1] / found[0] if found[0] else 1.0


def _placed(vectors: DataFrame, groups: DataFrame) -> DataFrame:
    """``vectors`` with the group each belongs to as ``home``: its own id where it is alone."""
    return (vectors.join(groups, F.col("id") == F.col("node"), "left")
            .select(*vectors.columns, F.coalesce("component", "id").alias("home")))


def near_vectors(df: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Vectors of equal, non-null label link at a cosine of ``threshold`` or more.
    ``n_links`` counts the others linked directly, ``component_id`` is the smallest
    id reachable by links, and ``kept`` marks the row that carries it. Vectors that
    cannot be compared, and empty tables, have no links. Equal vectors of one label
    always link. Ids are expected to be unique.
    """
    members = written(unit_vectors(df, id_col, vector_col, label_col).withColumn("same", F.md5("unit"))
                      .withColumn("share", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int")), "unit-vectors")
    shares = members.groupBy("label", "same", "share").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = written(shares.groupBy("label", "same").agg(F.min("id").alias("id"), F.sum("copies").alias("copies")), "vector-classes")
    vectors = written(members.select("id", "label", "unit", "half").join(classes.select("id", "copies"), "id"), "distinct-vectors")
    lists = groups = None
    connected = 0
    for seed in count():
        placed = vectors.withColumn("home", F.col("id")) if groups is None else _placed(vectors, groups)
        edges = projected_neighbours(placed, seed)
        if lists is not None:
            ends = placed.select("id", "home")
            edges = edges.union(lists.drop("inside").join(ends.toDF("a", "of_a"), "a").join(ends.toDF("b", "of_b"), "b")
                                .select("a", "b", "sim", F.col("of_a") == F.col("of_b")))
        lists = written(best_lists(edges, threshold, NEIGHBOURS), "lists")
        for r in range(ROUNDS):
            found = neighbours_of_neighbours(placed, lists)
            lists = written(best_lists(lists.union(found), threshold, NEIGHBOURS << (r + 1)), "lists")
        near = lists.where(F.col("sim") >= threshold - SLACK).select("a", "b")
        groups = connected_components(near if groups is None else near.union(groups), "a", "b")
        before, connected = connected, groups.where("node != component").count()
        if connected == before and audit(vectors, groups, threshold) >= TARGET_RECALL:
            break
    links = written(exact_links(vectors, groups, threshold), "vector-links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    parts = connected_components(links.select(F.col("id").alias("a"), F.explode("near").alias("b")), "a", "b")
    placed = classes.join(counts, "id", "left").join(parts, F.col("id") == F.col("node"), "left").select(
        "label", "same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"))
    found = (members.select("id", "label", "same", "share")
             .join(shares.select("label", "same", "share").join(placed, ["label", "same"]), ["label", "same", "share"]))
    return (df.select(F.col(id_col).cast("long").alias("vec_id")).join(found, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicates among all stored embeddings of equal label, at a cosine of 0.98 or more."""
    return near_vectors(read(spark, base_dir, "embeddings"))

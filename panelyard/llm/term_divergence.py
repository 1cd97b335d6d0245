"""How far the sources of a language differ in the terms they use.

Each source has a column of counts over the language's vocabulary. The
vocabulary is ordered by the counts that its terms have in all sources, so
that equal counts lie together and a column shrinks to a few runs. Two columns
are compared run by run: between two run boundaries of either, all terms differ
by the same amount, which is taken times their number.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelyard.llm.common import read, written

#: Shares of a source's terms are whole numbers out of this.
WHOLE = 1_000_000_000
#: Lower-cases A-Z and blanks all other ASCII characters but a-z.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Terms that a task gathers before it passes their counts on.
GATHERED = 400_000
#: Bytes of a text that are cut into terms at once.
STRETCH = 1 << 20
#: Counts of one block of the vocabulary, over all sources.
BLOCK = 1 << 20


def _stretches(text: str | None) -> Iterator[list[bytes]]:
    data, at = (text or "").encode().translate(LETTERS), 0
    while at < len(data):
        end = data.find(b" ", at + STRETCH)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def term_counts(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` occurrences and ``docs`` holding it.

    Every group of ``lang`` and ``source`` also has a row with a null term, so
    that groups without terms are known. Nulls count as empty strings.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> pa.RecordBatch:
            flat = [(*group, term, n, docs[term]) for group, (counts, docs) in found.items() for term, n in counts.items()]
            flat += [(*group, None, 0, 0) for group in found]
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*flat), (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                names=["lang", "source", "term", "n", "docs"])

        for b in batches:
            for lang, source, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)):
                counts, docs = found[lang, source]
                seen: set[bytes] = set()
                for terms in _stretches(text.as_py()):
                    counts.update(terms)
                    seen.update(terms)
                docs.update(seen)
                if len(seen) > GATHERED or b.num_rows and sum(len(c) for c, _ in found.values()) > GATHERED:
                    yield rows()
        if found:
            yield rows()

    named = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("")).alias("lang"),
                        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), F.col(text_col).alias("text"))
    return (named.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n: Column, total: Column, terms: Column) -> Column:
    return F.expr("1") + F.call_function("div", (n + 1).cast("decimal(28,0)") * F.lit(WHOLE), (total + terms).cast("decimal(28,0)"))


def run_lengths(counts: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of equal neighbours: the place behind each run, and its count. Row ``i`` stands for ``repeats[i]`` terms."""
    last = np.flatnonzero(np.append(counts[1:] != counts[:-1], True))
    return np.cumsum(repeats)[last], counts[last]


def run_difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """The difference of shares ``a`` from shares ``b``, summed over all terms; both are given as runs."""
    ends = np.union1d(a[0], b[0])
    p, q = a[1][np.searchsorted(a[0], ends)], b[1][np.searchsorted(b[0], ends)]
    return int(((p - q) * (p - q) // q * np.diff(ends, prepend=0)).sum())


def source_differences(vocabulary: DataFrame, totals: dict[str, dict[str, tuple[int, int]]]) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, over all terms of ``vocabulary``.

    ``vocabulary`` has ``lang`` and ``counts``, the non-zero counts by source;
    ``totals`` has each source's summed counts and the size of its vocabulary.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter = Counter()

        def block(lang: str, counts: list[list[dict]], repeats: np.ndarray) -> None:
            sources = list(totals[lang])
            at = {s: i for i, s in enumerate(sources)}
            table = np.zeros((len(sources), len(counts)), np.int64)
            for i, own in enumerate(counts):
                for c in own:
                    table[at[c["source"]], i] = c["n"]
            columns = []
            for source, row in zip(sources, table):
                ends, n = run_lengths(row, repeats)
                total, terms = totals[lang][source]
                columns.append((ends, np.array([1 + WHOLE * (v + 1) // (total + terms) for v in n.tolist()], np.int64)))
            for a, left in zip(sources, columns):
                for b, right in zip(sources, columns):
                    if a != b:
                        sums[lang, a, b] += run_difference(left, right)

        for b in batches:
            langs, counts, repeats = b.column(0).to_pylist(), b.column(1), b.column(2).to_numpy()
            start = 0
            while start < b.num_rows:
                lang, end = langs[start], start + 1
                most = start + max(1, BLOCK // len(totals[lang]))
                while end < min(b.num_rows, most) and langs[end] == lang:
                    end += 1
                block(lang, counts[start:end].to_pylist(), repeats[start:end])
                start = end
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*((*k, v) for k, v in sums.items()))],
                                             names=["lang", "source", "item", "value"])

    alike = written(vocabulary.groupBy("lang", "counts").agg(F.count("*").alias("repeats")), "equal-counts")
    n = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Ranges are told apart by the first counts alone, which keeps the sampled bounds short.
    return (alike.repartitionByRange(n, F.col("lang"), F.slice("counts", 1, 2)).sortWithinPartitions("lang", "counts")
            .mapInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
               min_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first, ties by item).

    Part ``pair`` compares a source with each other source of its language;
    part ``term`` lists the ``top`` terms that a source uses more than its
    language does. Only terms in at least ``min_docs`` documents of the language
    count. Languages without such terms have pairs of value 0. Null texts,
    languages and sources count as empty ones; an empty table gives no rows.
    """
    counts = written(term_counts(docs, text_col, lang_col, source_col), "term-counts")
    kept = written(counts.where("term is not null").groupBy("lang", "term")
                   .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                        F.array_sort(F.collect_list(F.struct("source", "n"))).alias("counts"))  # one element per source
                   .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    by_source = kept.select("lang", "term", "total", F.inline("counts"))
    langs = kept.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("*").alias("terms"))
    groups = written(counts.where("term is null").select("lang", "source")
                     .join(by_source.groupBy("lang", "source").agg(F.sum("n").alias("source_total")), ["lang", "source"], "left")
                     .join(langs, "lang", "left").na.fill(0), "groups")

    # The result has a row for each two sources of a language; this has one for each source.
    totals: dict[str, dict[str, tuple[int, int]]] = defaultdict(dict)
    for g in groups.orderBy("lang", "source").toLocalIterator():
        totals[g.lang][g.source] = g.source_total, g.terms
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = (pairs.join(source_differences(kept.select("lang", "counts"), dict(totals)), ["lang", "source", "item"], "left")
             .na.fill(0).withColumn("part", F.lit("pair")))

    p = _share(F.col("n"), F.col("source_total"), F.col("terms"))
    q = _share(F.col("total"), F.col("lang_total"), F.col("terms"))
    terms = (by_source.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"), F.lit("term").alias("part")))

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    best = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).select(*columns).union(best.select(*columns))


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sources of the stored documents compared by language: pairs of sources and their telling terms."""
    return divergence(read(spark, base_dir, "documents"))

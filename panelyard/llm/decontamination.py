"""Finding benchmark passages in documents by word windows.

Everything here is DataFrame expressions. Documents are first screened: any
occurrence of a window of L words holds a run of about L/2 words that starts at a
multiple of the rest, so only every few words a run is hashed and looked up
among the benchmark's runs. Documents with a match are then compared window
by window, on the words themselves.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.llm.common import read, written

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows are broadcast while they and their item ids take up to this many bytes; beyond, they are joined by shuffling.
BROADCAST_BYTES = 100_000_000
#: Words of a document that are compared at a time, so that a row of windows stays small however long the text is.
STRETCH = 4096


def words(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters; A-Z must be lower-cased before. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def plain_case(text: Column) -> Column:
    """A-Z lower-cased, all other characters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _runs(ws: Column, length: int, step: int) -> Column:
    """Hashes of ``length``-word runs starting at every ``step``-th word."""
    starts = F.when(F.size(ws) >= length, F.sequence(F.lit(1), F.size(ws) - length + 1, F.lit(step)))
    return F.transform(F.coalesce(starts, F.array().cast("array<int>")), lambda i: F.xxhash64(F.slice(ws, i, length)))


def _windows(ws: Column, length: int, before: Column | int = 0) -> Column:
    """Every window of ``length`` words with its position, the words joined by spaces (which no word holds).

    ``before`` is the number of words in front of ``ws``.
    """
    starts = F.when(F.size(ws) >= length, F.sequence(F.lit(1), F.size(ws) - length + 1))
    return F.transform(starts, lambda i: F.struct((i + before).alias("at"), F.lit(length).alias("length"),
                                                  F.concat_ws(" ", F.slice(ws, i, length)).alias("window")))


def _stretches(ws: Column, overlap: int) -> Column:
    """``ws`` in stretches of ``STRETCH`` words, each with the next ``overlap`` words and the number of words before it."""
    return F.transform(F.sequence(F.lit(0), F.size(ws), F.lit(STRETCH)), lambda n: F.struct(
        n.alias("before"), F.slice(ws, n + 1, STRETCH + overlap).alias("ws")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the places of benchmark windows as (first word from 1, number of
    words), sorted, and may overlap; ``items`` are the ids, as sorted strings, of the
    benchmark items with a window in the document. A window is ``window``
    consecutive words of an item; an item of fewer words is one window, an item
    without words none. Null texts have no words; without hits both arrays are empty.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))

    def of_item(ws: Column) -> Column:
        return F.when(F.size(ws) >= window, _windows(ws, window)).when(F.size(ws) > 0, F.array(F.struct(
            F.lit(1).alias("at"), F.size(ws).alias("length"), F.concat_ws(" ", ws).alias("window"))))

    wanted = written(items.select("item", F.inline(of_item(words(plain_case(F.col("text"))))))
                     .groupBy("length", "window").agg(F.collect_set("item").alias("items")), "benchmark-windows")
    lengths = sorted(r[0] for r in wanted.select("length").distinct().collect())  # at most ``window`` values
    taken = wanted.agg(F.sum(F.octet_length("window") + F.octet_length(F.array_join("items", ",")) + 16 * (F.size("items") + 4))).first()[0]
    hint = F.broadcast if (taken or 0) <= BROADCAST_BYTES else lambda df: df

    halves = {n: (n + 1) // 2 for n in lengths}
    folded = words(plain_case(F.col("text")))  # as the windows: the lower case of a Greek sigma depends on what follows
    screen = docs.select("doc_id", folded.alias("ws")).select(
        "doc_id", F.size("ws").cast("long").alias("n_words"),
        F.array(*(_runs(F.col("ws"), h, n - h + 1) for n, h in halves.items())).cast("array<array<bigint>>").alias("runs"))
    screened = written(screen, "document-runs")
    runs = wanted.select(F.split("window", " ").alias("ws"), "length").select(F.explode(F.flatten(F.array(
        *(F.when(F.col("length") == n, _runs(F.col("ws"), h, 1)).otherwise(F.array().cast("array<bigint>"))
          for n, h in halves.items())).cast("array<array<bigint>>"))).alias("run")).distinct()
    likely = (screened.select("doc_id", F.explode(F.flatten("runs")).alias("run")).join(hint(runs), "run", "left_semi")
              .select("doc_id").distinct())

    exact = docs.join(likely, "doc_id", "left_semi").select("doc_id", words(plain_case(F.col("text"))).alias("ws")).select(
        "doc_id", F.inline(_stretches(F.col("ws"), window - 1)))
    every = F.flatten(F.array_compact(F.array(*(_windows(F.col("ws"), n, F.col("before")) for n in lengths)))) if lengths else None
    if every is None:
        return screened.select("doc_id", "n_words", F.array().cast("array<struct<at:int,length:int>>").alias("spans"),
                               F.array().cast("array<string>").alias("items"))
    hits = (exact.select("doc_id", F.inline(every)).join(hint(wanted), ["length", "window"]).groupBy("doc_id")
            .agg(F.sort_array(F.collect_set(F.struct("at", "length"))).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return screened.select("doc_id", "n_words").join(hits, "doc_id", "left").select(
        "doc_id", "n_words", *(F.coalesce(c, F.array().cast(hits.schema[c].dataType)).alias(c) for c in ("spans", "items")))


def covered_words(spans: Column) -> Column:
    """How many words lie in at least one of the sorted ``spans``."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(acc: Column, s: Column) -> Column:
        end = F.greatest(acc["end"], s["at"] + s["length"])
        return F.struct(end.alias("end"), (acc["n"] + end - F.greatest(acc["end"], s["at"])).cast("long").alias("n"))

    return F.aggregate(spans, start, add, lambda acc: acc["n"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty stands in a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every stored document stands in passages of 13 words that a benchmark item holds too."""
    hits = benchmark_hits(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", covered_words(F.col("spans")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256")).withColumn(
        "contaminated", is_contaminated(F.col("n_hit"), F.col("n_words")))

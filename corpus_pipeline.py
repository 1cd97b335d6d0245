"""From stored documents to packed training sequences, in five steps.

Each step takes the documents that the one before it left, written as Parquet
in between. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.llm import decontamination, packing, simhash, suffixes, toxicity
from panelyard.llm.common import read, written
from panelyard.llm.tokens import tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leaves out documents that a model of the stored labels finds toxic."""
    labels = read(spark, base_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    model = toxicity.train(docs, labels)
    return docs.where(toxicity.score_text(model, F.col("text")) < 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each group of near-duplicates only the document with the smallest id stays."""
    copies = simhash.near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages that occur earlier out of the texts; every document stays, if only with an empty text."""
    cut = suffixes.remove_repeats(docs).select("doc_id", suffixes.whole_characters(F.col("kept")).alias("left_text"))
    rest = docs.withColumn("text", F.col("text").isNull())  # nulls stay null
    joined = rest.join(cut, "doc_id").withColumn("text", F.when(~F.col("text"), F.col("left_text")))
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leaves out documents of which a twentieth or more stands in benchmark passages."""
    hits = decontamination.benchmark_hits(docs, read(spark, base_dir, "benchmark"))
    n_hit = decontamination.covered_words(F.col("spans"))
    return docs.join(hits.where(decontamination.is_contaminated(n_hit, F.col("n_words"))).select("doc_id"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of what is left, placed in sequences of at most 2,048."""
    return packing.pack_documents(docs, tokenizer_path(), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", drop_repeated_passages),
    ("benchmark_overlap", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All steps over the stored documents; returns the packed pieces."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, base_dir), name)
    return STAGES[-1][1](spark, docs, base_dir)

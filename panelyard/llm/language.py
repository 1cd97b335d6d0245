"""Language identification from character n-grams.

Sparse multinomial logistic regression on TF-IDF weighted character n-grams,
trained by follow-the-regularised-leader with elastic-net penalties, its
probabilities calibrated by a temperature. Document frequencies come from every
training document; the weights from a bounded sample of each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.llm.common import read

#: N-grams of one to three characters are hashed to this many features.
FEATURES = 1 << 15
#: About how many documents of each language the weights are fitted on.
PER_LANGUAGE = 1500
UNKNOWN = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of a lower-cased text and how often each occurs."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mix = np.uint64(0x9E3779B97F4A7C15)
    grams, h = [], np.zeros(len(c), np.uint64)
    for n in range(min(3, len(c))):
        h = (h[:len(c) - n] + c[n:] + np.uint64(n + 1)) * mix
        h ^= h >> np.uint64(31)
        grams.append((h * mix) >> np.uint64(64 - FEATURES.bit_length() + 1))
    count = np.bincount(np.concatenate(grams).astype(np.int64), minlength=FEATURES) if grams else np.zeros(0, int)
    found = np.flatnonzero(count)
    return found, count[found]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A text's features and their TF-IDF values, scaled to length one."""
        found, count = ngram_counts(text)
        value = np.log1p(count) * self.idf[found]
        return found, value / max(np.sqrt((value * value).sum()), 1e-12)

    def logits(self, text: str) -> np.ndarray:
        found, value = self.vector(text)
        return value @ self.weights[found] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = _softmax(self.logits(text) / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], languages: list[str], idf: np.ndarray, epochs: int = 3, rate: float = 0.5, l1: float = 0.02,
        l2: float = 0.1) -> LanguageModel:
    """Weights by FTRL-proximal over the texts in a seeded order; every fifth text sets the temperature."""
    names = sorted(set(languages))
    model = LanguageModel(names, idf, np.zeros((len(idf), len(names))), np.zeros(len(names)))
    rows = [(*model.vector(t), names.index(y)) for t, y in zip(texts, languages)]
    order = np.random.default_rng(0).permutation(len(rows))
    late = order[::5] if len(rows) >= 50 else order
    early = np.setdiff1d(order, late) if len(rows) >= 50 else order
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for i in np.random.default_rng(1).permutation(early):
            found, value, y = rows[i]
            w = model.weights[found]
            error = _softmax(value @ w + model.bias)
            error[y] -= 1
            grad = value[:, None] * error
            root = np.sqrt(n[found])
            n[found] += grad * grad
            grown = np.sqrt(n[found])
            z[found] += grad - (grown - root) / rate * w
            zf = z[found]
            model.weights[found] = np.where(np.abs(zf) <= l1, 0, (np.sign(zf) * l1 - zf) / (grown / rate + l2))
            model.bias -= 0.01 * error
    if len(late):
        logits = np.array([model.logits(texts[i]) for i in late])
        truth = np.array([rows[i][2] for i in late])
        losses = {t: -np.log(np.maximum(_softmax(logits / t)[np.arange(len(late)), truth], 1e-12)).mean()
                  for t in np.geomspace(0.05, 5, 60)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def document_frequencies(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Smoothed inverse document frequencies of all features over every text of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(FEATURES + 1, np.int64)  # the last entry counts documents
        for b in batches:
            for t in b.column(0):
                df[ngram_counts(t.as_py())[0]] += 1
                df[-1] += 1
        found = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(df[found])], names=["feature", "n"])

    total = np.zeros(FEATURES + 1, np.int64)
    for feature, n in (docs.select(text_col).where(F.col(text_col).isNotNull()).mapInArrow(count, "feature int, n long")
                       .groupBy("feature").agg(F.sum("n")).collect()):  # one row per feature
        total[feature] = n
    return np.log((1 + total[-1]) / (1 + total[:-1])) + 1


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """A model of every language that labels a text of ``docs``; texts without a language only count for frequencies."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = labelled.groupBy(lang_col).count().collect()
    share = F.lit(0.0)
    for lang, n in sizes:
        share = F.when(F.col(lang_col) == lang, F.lit(PER_LANGUAGE / n)).otherwise(share)
    sample = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < share * (1 << 30))
    rows = sorted((r[0], r[1]) for r in sample.select(text_col, lang_col).collect()) if sizes else []
    return fit([t for t, _ in rows], [y for _, y in rows], document_frequencies(docs, text_col))


def identify(model: LanguageModel, text: Column) -> Column:
    """``struct<lang_pred, score>`` of each whole text."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for p in parts:
            yield pd.DataFrame([model.predict(t) for t in p], columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every stored document; one document in five is held out of training."""
    docs = read(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")

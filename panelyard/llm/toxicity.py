"""Toxicity by compression distance.

Two zstandard dictionaries are made, one from toxic and one from ordinary
text. A window of a text that toxic words run through compresses better with
the first. Each word is written as a sixteen-byte code before compression, so a
match is always a whole word and other text costs the same with both. The
largest and typical differences over a document's windows become a score, whose
weights are calibrated on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.llm.common import read

WINDOW_WORDS = 32
#: Labelled documents of each class that a model is fitted on, at most.
SAMPLE = 4000
#: Evidence (in nats) below which a word's uneven spread between the classes may be chance.
CHANCE = 20
DICTIONARY_SIZES = (10, 20, 40, 80, 160, 300, 600)


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(None, b".,;:!?\"()").split()


def _coded(words: list[bytes]) -> bytes:
    return b"".join(map(xxhash.xxh3_128_digest, words))


def _compressor(terms: list[bytes]) -> zstandard.ZstdCompressor:
    """A compressor whose dictionary holds the codes of ``terms``, the most telling ones last, where zstd looks first."""
    content = _coded(terms[::-1]) or bytes(16)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=1, dict_data=dictionary, write_content_size=False)


@dataclass
class ToxicityModel:
    """Dictionary words of both classes and the weights of the score."""

    toxic: list[bytes]
    ordinary: list[bytes]
    weights: np.ndarray

    def __post_init__(self) -> None:
        self._pair = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_pair": None}

    def features(self, text: str | None) -> np.ndarray:
        """Best window, mean of the best three, mean of all, in bytes saved by the toxic dictionary, and a constant."""
        self._pair = self._pair or (_compressor(self.toxic), _compressor(self.ordinary))
        coded, step = _coded(_words(text)), 16 * WINDOW_WORDS
        toxic, ordinary = (c.compress for c in self._pair)
        saved = sorted((len(ordinary(w)) - len(toxic(w)) for w in (
            coded[i:i + step] for i in range(0, len(coded), step))), reverse=True) or [0]
        return np.array([min(saved[0], 24), min(sum(saved[:3]) / 3, 24), min(sum(saved) / len(saved), 24), 1.0])

    def score(self, text: str | None) -> float:
        """Between 0 and 1; a text without words scores as one in which no window differs."""
        return 1 / (1 + math.exp(-float(np.clip(self.features(text) @ self.weights, -30, 30))))


def _telling(own: list[str], other: list[str]) -> list[bytes]:
    """Words that mark ``own`` off from ``other``, most telling first.

    A word counts once per word it follows, so that passages copied between
    documents do not pass for typical vocabulary.
    """
    def spread(texts: list[str]) -> Counter:
        seen = defaultdict(set)
        for t in texts:
            words = _words(t)
            for before, w in zip([b"", *words], words):
                seen[w].add(before)
        return Counter({w: len(s) for w, s in seen.items()})

    a, b = spread(own), spread(other)
    na, nb = max(1, a.total()), max(1, b.total())
    gain = {w: n * math.log(n / na * nb / (b[w] + 1)) for w, n in a.items() if n >= 3 and n * nb > 3 * na * (b[w] + 1)}
    return sorted((w for w, g in gain.items() if g > CHANCE), key=lambda w: (-gain[w], w))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> tuple[np.ndarray, float]:
    """Weights by Newton's method, and the mean log loss."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hess = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w + np.linalg.solve(hess, x.T @ (y - p) - ridge * w)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w, float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))) if len(y) else 0.0


def fit(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Dictionaries from half of the texts; weights and dictionary size from the other half.

    Labels of one class alone teach nothing: every text then scores below 0.5.
    """
    halves = [[], []]
    for t, y in zip(texts, toxic):
        halves[xxhash.xxh32_intdigest((t or "").encode()) & 1].append((t, y))
    learn, calibrate = halves
    sides = [[t for t, y in learn if y == k] for k in (0, 1)]
    bad, good = _telling(sides[1], sides[0]), _telling(sides[0], sides[1])
    y = np.array([k for _, k in calibrate], float)
    best = None
    for size in DICTIONARY_SIZES:
        model = ToxicityModel(bad[:size], good[:size], np.zeros(4))
        x = np.array([model.features(t) for t, _ in calibrate]).reshape(-1, 4)
        model.weights, loss = _logistic(x, y)
        if best is None or loss < best[0]:
            best = (loss, model)
    model = best[1]
    if len(set(toxic)) < 2 or not y.any():
        model.weights = np.array([0, 0, 0, -3.0])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id",
                    text_col: str = "text") -> list:
    """Up to ``per_class`` (text, label) rows of each label value, chosen by a hash of the id."""
    chosen = None
    for value in (0, 1):
        some = labels.where(F.col(label) == value).select(id_col, label).orderBy(F.xxhash64(id_col), id_col).limit(per_class)
        chosen = some if chosen is None else chosen.union(some)
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, label).collect()


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """A model fitted on at most ``SAMPLE`` labelled documents of each class."""
    rows = sorted((t or "", y) for t, y in labelled_sample(docs, labels, label, SAMPLE))
    return fit([t for t, _ in rows], [y for _, y in rows])


def score_text(model: ToxicityModel, text: Column) -> Column:
    """The toxicity of each whole text, between 0 and 1; null scores like an empty text."""
    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for p in parts:
            yield pd.Series([model.score(t) for t in p], dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """One document in five, kept out of all training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every stored document, learnt from labelled documents that are not held out."""
    docs, labels = read(spark, base_dir, "documents"), read(spark, base_dir, "labels")
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       score_text(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))

"""Finding secrets in texts: by known forms, and by how random a string looks.

Known forms are assignments to words like ``password``, access keys and long
hexadecimal strings. Other long strings go through three tests in the encoding
that their characters suggest: whether all symbols are equally frequent,
whether high and low symbols alternate as often as by chance, and whether
neighbours are uncorrelated. Ordinary writing fails them the more clearly the
longer it is. How it scores is learnt from strings that follow the letter pairs
of all short words of the corpus, per encoding and length. From that each string
gets the chance that ordinary writing looks as random, and the ones reported are
chosen, per length, so that few of them are ordinary writing.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.llm.common import read, written

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Kinds of findings; those at one place are listed in this order.
KINDS = ("assign", "access", "hex", "random")

STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Encodings by their symbols in order of value. A string has the first that holds all its characters.
ENCODINGS = (
    "0123456789",
    "0123456789abcdef",
    "0123456789ABCDEF",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=",
)
SYMBOLS = ENCODINGS[-1]
#: Lengths at which ordinary writing is scored; a string is held against the longest that it reaches.
LENGTHS = (20, 24, 28, 32, 40, 48, 56, 64, 80, 96, 128, 192, 256)
#: Ordinary strings made up for each encoding.
TRIALS = 1000
#: Chances are counted in steps of a tenth of a decimal place, down to 1e-40.
STEPS = 400

FOUND = "id string, found array<struct<kind: int, start: int, end: int, size: int, step: int>>"


def randomness(values: np.ndarray, symbols: int) -> np.ndarray:
    """Distance of strings from random ones: squared deviations of three tests, summed.

    ``values`` has a string of symbol values per row. For random strings each
    deviation is about standard normal, whatever their length.
    """
    rows, n = values.shape
    counts = np.bincount((values + symbols * np.arange(rows)[:, None]).ravel(), minlength=rows * symbols).reshape(rows, symbols)
    chi = symbols / n * (counts.astype(float) ** 2).sum(axis=1) - n
    uniformity = (chi - (symbols - 1)) / math.sqrt(2 * (symbols - 1) * (n - 1) / n)

    high = values >= symbols / 2
    above = high.sum(axis=1)
    both = 2.0 * above * (n - above)
    runs = 1 + (high[:, 1:] != high[:, :-1]).sum(axis=1)
    spread = np.sqrt(np.maximum(both * (both - n), 1) / (n * n * (n - 1.0)))
    alternation = np.where(both > n, (runs - both / n - 1) / spread, math.sqrt(n))

    centred = values - values.mean(axis=1, keepdims=True)
    power = (centred ** 2).sum(axis=1)
    product = (centred[:, 1:] * centred[:, :-1]).sum(axis=1)
    correlation = np.where(power > 0, product / np.maximum(power, 1e-9), 1) * math.sqrt(n) + 1 / math.sqrt(n)
    return uniformity ** 2 + alternation ** 2 + correlation ** 2


class OrdinaryWriting:
    """Scores of strings that follow given counts of symbol pairs, per encoding and length."""

    def __init__(self, pairs: np.ndarray):
        rng = np.random.default_rng(0)
        self.scores = np.zeros((len(ENCODINGS), len(LENGTHS), 2))
        for e, symbols in enumerate(ENCODINGS):
            own = [SYMBOLS.index(c) for c in symbols]
            seen = pairs[np.ix_(own, own)]
            usual = seen.sum(axis=0) + 1 / len(own)
            usual /= usual.sum()
            follow = np.cumsum(seen + usual, axis=1)  # what rarely has a next symbol is followed by the usual ones
            follow /= follow[:, -1:]
            text = np.zeros((TRIALS, LENGTHS[-1]), np.int64)
            text[:, 0] = np.minimum(np.searchsorted(np.cumsum(usual), rng.random(TRIALS)), len(own) - 1)
            for i in range(1, LENGTHS[-1]):
                text[:, i] = np.minimum((follow[text[:, i - 1]] < rng.random((TRIALS, 1))).sum(axis=1), len(own) - 1)
            for k, n in enumerate(LENGTHS):
                scores = np.log(randomness(text[:, :n], len(own)) + 1e-9)
                self.scores[e, k] = scores.mean(), scores.std()

    def step(self, encoding: int, size: int, score: float) -> int:
        """The chance that ordinary writing looks as random, as the number of tenths of decimal places before it."""
        mean, spread = self.scores[encoding, size]
        chance = 0.5 * math.erfc((mean - math.log(score + 1e-9)) / spread / math.sqrt(2))
        return min(STEPS, int(-10 * math.log10(max(chance, 1e-300))))


def pair_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each symbol follows each other one in words too short to be examined, over all texts."""
    size = len(SYMBOLS)
    code = np.full(256, size, np.int64)
    code[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1) ** 2, np.int64)
        for b in batches:
            for text in b.column(0):
                data = STRING.sub(" ", text.as_py() or "").encode()
                for at in range(0, len(data), 1 << 20):
                    v = code[np.frombuffer(data, np.uint8, min(len(data) - at, (1 << 20) + 1), at)]
                    total += np.bincount(v[:-1] * (size + 1) + v[1:], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])

    pairs = np.zeros((size + 1) ** 2)
    for pair, n in docs.select(text_col).mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        pairs[pair] = n
    return pairs.reshape(size + 1, size + 1)[:size, :size]


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind of each secret of a known form."""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return found + [(*m.span(), kind) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]


def _encoding(string: str) -> int:
    characters = set(string)
    return next(i for i, symbols in enumerate(ENCODINGS) if characters.issubset(symbols))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ordinary: float = 0.01) -> DataFrame:
    """``id`` and ``found``: the secrets of each text as structs of ``start``, ``end`` and ``kind``, in order.

    Places count characters; ``end`` is exclusive. Kind ``random`` is for strings
    outside the known forms; about a share ``ordinary`` of them at most is
    expected to be ordinary writing, within each doubling of length. Null and
    empty texts have no secrets. Every row has its result, also where ids repeat.
    """
    writing = OrdinaryWriting(pair_counts(docs, text_col))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found, strings = [], defaultdict(list)
            for row, value in enumerate(b.column(1)):
                text = value.as_py() or ""
                known = sorted(known_forms(text))
                found.append([(kind, start, end, 0, 0) for start, end, kind in known])
                starts, ends = [start for start, *_ in known], list(accumulate((end for _, end, _ in known), max))
                for m in STRING.finditer(text):
                    before = bisect_left(starts, m.end())
                    if not before or ends[before - 1] <= m.start():  # apart from all known forms
                        strings[_encoding(m.group()), m.end() - m.start()].append((row, m.start(), m.group()))
            for (encoding, n), own in strings.items():
                symbols = ENCODINGS[encoding].encode()
                value = np.zeros(128, np.int64)
                value[list(symbols)] = np.arange(len(symbols))
                size, many = sum(n >= k for k in LENGTHS) - 1, max(1, (1 << 18) // n)
                for lo in range(0, len(own), many):
                    some = own[lo:lo + many]
                    values = value[np.frombuffer("".join(s for *_, s in some).encode(), np.uint8)].reshape(len(some), n)
                    for (row, start, _), score in zip(some, randomness(values, len(symbols))):
                        found[row].append((3, start, start + n, n.bit_length(), writing.step(encoding, size, float(score))))
            keys = ("kind", "start", "end", "size", "step")
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([[dict(zip(keys, f)) for f in sorted(own, key=lambda f: (f[1], f[0]))] for own in found],
                                       pa.list_(pa.struct([(k, pa.int32()) for k in keys])))], names=["id", "found"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scanned = written(chosen.mapInArrow(scan, FOUND.replace("string", chosen.schema["id"].dataType.simpleString(), 1)), "secrets")
    least = least_steps(scanned.select(F.inline("found")).where("kind = 3").groupBy("size", "step").count().collect(), ordinary)
    sizes = F.create_map(*(F.lit(v) for pair in least.items() for v in pair)) if least else F.lit(None).cast("map<int, int>")
    kinds = F.array(*map(F.lit, KINDS))
    return scanned.select("id", F.transform(
        F.filter("found", lambda f: (f["kind"] < 3) | (f["step"] >= sizes[f["size"]])),
        lambda f: F.struct(f["start"], f["end"], F.get(kinds, f["kind"]).alias("kind"))).alias("found"))


def least_steps(counts: list[tuple[int, int, int]], ordinary: float) -> dict[int, int]:
    """Per length class the step from which strings are reported (false discovery control by Benjamini and Hochberg).

    ``counts`` has rows of class, step and number of strings.
    """
    by_size = defaultdict(lambda: np.zeros(STEPS + 1))
    for size, step, n in counts:
        by_size[size][step] += n
    chance = 10.0 ** (-np.arange(STEPS + 1) / 10)
    least = {}
    for size, n in by_size.items():
        good = np.flatnonzero(chance * n.sum() <= ordinary * np.cumsum(n[::-1])[::-1])
        least[size] = int(good[0]) if len(good) else STEPS + 1
    return least


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of the stored documents: how many of each known form, and all places as ``kind:start:end``."""
    found = scan_secrets(read(spark, base_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def number(kind):
        return F.size(F.filter("found", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(number, KINDS[:3]),
                        F.sha2(listed(F.filter("found", lambda f: f["kind"] != "random")), 256).alias("base_sha256"),
                        listed("found").alias("spans"))

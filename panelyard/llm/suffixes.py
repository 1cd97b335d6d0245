"""Removing passages that occur earlier in the corpus, by sorted suffixes.

A byte goes if some string of ``SPAN`` bytes around it also starts earlier: in a
document with a smaller id, or before in the same one.

Sorting a suffix for every byte would move a hundred times the text. Every
window of ``SPAN`` bytes has an *anchor*: its ``GRAM`` bytes with the smallest hash, the
first of them if there are several. Equal windows have equal anchors, so only
suffixes that begin at anchors are sorted, and of those only the ones whose
anchor occurs more than once. Neighbouring windows mostly share their anchor;
such a run of windows is a *stretch*.

1. Anchors are counted over all documents.
2. Each task sorts the suffixes of its repeated anchors into front-coded runs:
   a suffix is stored as the length it shares with the one before, and the rest.
3. Runs are exchanged by anchor and merged by a loser tree that knows the shared
   lengths and never compares a known prefix again.
4. In the merged order, suffixes with the same anchor are neighbours; their
   windows are compared, and all but the earliest of equal ones are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.llm.common import grouped, read, written

SPAN = 100
GRAM = 32
#: Stretches merged in one unit of work, about.
UNIT = 100_000
#: Anchors that occur more often are sorted window by window, which spreads them over many units.
CROWDED = 300_000
CHUNK_BYTES = 2_000_000
RUN_BYTES = 24_000_000
#: Bytes of whole UTF-8 characters, as a pattern.
WHOLE = (r"[\x00-\x7F]+|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
         r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}")


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at every position where as many follow."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    span = 1
    while span < length:
        step = min(span, length - span)
        h = h[:len(h) - step] * np.uint64(0x9E3779B97F4A7C15) + h[step:]
        h ^= h >> np.uint64(32)
        span += step
    return h


def stretches(texts: list[bytes]) -> np.ndarray:
    """All stretches of the texts, in order: rows ``text``, ``start``, ``windows``, ``anchor`` (place in the text) and ``hash``."""
    size = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < SPAN:
        return np.zeros((5, 0), np.int64)
    h = gram_hashes(data, GRAM)
    low = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    seen, grams = 1, SPAN - GRAM + 1
    while seen < grams:
        step = min(seen, grams - seen)
        low = np.minimum(low[:len(low) - step], low[step:])
        seen += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    end = np.cumsum(size)
    whole = np.arange(len(anchor)) + SPAN <= np.repeat(end, size)[:len(anchor)]
    first = whole.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | ~whole[:-1]
    last = whole.copy()
    last[:-1] &= first[1:] | ~whole[1:]
    start = np.flatnonzero(first)
    text = np.searchsorted(end, start, side="right")
    base = (end - size)[text]
    return np.stack([text, start - base, np.flatnonzero(last) - start + 1, anchor[start] - base, h[anchor[start]].view(np.int64)])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes], list]]:
    """Ids, UTF-8 texts and third-column values of about ``CHUNK_BYTES`` of text at a time."""
    ids, texts, more, held = [], [], [], 0
    for b in batches:
        extra = b.column(2) if b.num_columns > 2 else None
        for i, (doc, text) in enumerate(zip(b.column(0).to_pylist(), b.column(1))):
            ids.append(doc)
            texts.append((text.as_py() or "").encode())
            more.append(extra[i].as_py() if extra is not None else None)
            held += len(texts[-1])
            if held >= CHUNK_BYTES:
                yield ids, texts, more
                ids, texts, more, held = [], [], [], 0
    if ids:
        yield ids, texts, more


def _repeated_anchors(docs: DataFrame, units: int, crowded: int) -> DataFrame:
    """``doc_id`` and ``places``: which stretches of a document (i32, by number) have an anchor found elsewhere too.

    A crowded anchor's number is stored as its complement, -1 - number.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, (ids, texts, _) in enumerate(_chunks(batches)):
            s = stretches(texts)
            per_doc = np.bincount(s[0], minlength=len(ids)).astype("<i4")
            unit = (s[4].view(np.uint64) % np.uint64(units)).astype(np.int64)
            short = (s[4].view(np.uint64) >> np.uint64(32)).astype("<u4")
            order = np.argsort(unit, kind="stable")
            cuts = np.searchsorted(unit[order], np.arange(units + 1))
            rows = [(task, number, -1, np.array(ids, "<i8").tobytes(), per_doc.tobytes())]
            for u in range(units):
                own = order[cuts[u]:cuts[u + 1]]
                if len(own):
                    rows.append((task, number, u, short[own].tobytes(), np.diff(own, prepend=0).astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["task", "chunk", "unit", "a", "b"])

    def repeated(t: pa.Table) -> Iterator[pa.RecordBatch]:
        hashes = [np.frombuffer(x, "<u4") for x in t["a"].to_pylist()]
        _, which, times = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        times = np.split(times[which], np.cumsum([len(x) for x in hashes])[:-1])
        rows = []
        for task, chunk, gaps, n in zip(t["task"].to_pylist(), t["chunk"].to_pylist(), t["b"].to_pylist(), times):
            place = np.cumsum(np.frombuffer(gaps, "<u4").astype(np.int64))
            place = np.where(n > crowded, -1 - place, place)[n > 1]
            if len(place):
                rows.append((task, chunk, place.astype("<i4").tobytes()))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary()))],
                                             names=["task", "chunk", "a"])

    def to_docs(t: pa.Table) -> Iterator[pa.RecordBatch]:
        docs_of, sizes, places = None, None, []
        for ids, a, b in zip(t["listed"].to_pylist(), t["a"].to_pylist(), t["b"].to_pylist()):
            if ids:
                docs_of, sizes = np.frombuffer(a, "<i8"), np.frombuffer(b, "<i4").astype(np.int64)
            else:
                places.append(np.frombuffer(a, "<i4"))
        if not places:
            return
        place = np.concatenate(places).astype(np.int64)
        number = np.where(place < 0, -1 - place, place)
        order = np.argsort(number)
        place, number, end = place[order], number[order], np.cumsum(sizes)
        doc = np.searchsorted(end, number, side="right")
        own = number - (end - sizes)[doc]
        own = np.where(place < 0, -1 - own, own).astype("<i4")
        cuts = np.flatnonzero(np.diff(doc, prepend=-1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs_of[doc[cuts]]), pa.array([x.tobytes() for x in np.split(own, cuts[1:])], pa.binary())],
            names=["doc_id", "places"])

    counted = written(docs.mapInArrow(count, "task int, chunk int, unit int, a binary, b binary"), "anchors")
    found = (counted.where("unit >= 0").repartition("unit").sortWithinPartitions("unit").select("unit", "task", "chunk", "a", "b")
             .mapInArrow(grouped(1, repeated), "task int, chunk int, a binary"))
    return (found.selectExpr("task", "chunk", "false as listed", "a", "null as b")
            .union(counted.where("unit < 0").selectExpr("task", "chunk", "true as listed", "a", "b"))
            .repartition("task", "chunk").sortWithinPartitions("task", "chunk")
            .mapInArrow(grouped(2, to_docs), "doc_id long, places binary"))


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """Length of the longest common prefix, of which ``known`` bytes are known to agree."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int]]:
    """Merges sorted runs of front-coded strings; yields (run, length shared with the string before).

    A run gives (length shared with its previous string, the rest). Every
    waiting string carries the length it shares with the last one that went out. Of two
    strings, the one that shares more comes first; only when both share the same
    length are bytes compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    text: list[bytes] = [b""] * size
    shared = [-1] * size  # -1: the run has ended

    def advance(r: int) -> None:
        step = next(runs[r], None)
        if step is None:
            shared[r] = -1
        else:
            shared[r] = step[0]
            text[r] = text[r][:step[0]] + step[1]

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length becomes that with the winner."""
        x, y = shared[a], shared[b]
        if x != y:
            return (a, b) if x > y else (b, a)
        if x < 0:
            return a, b
        s, t = text[a], text[b]
        n = shared_length(s, t, x)
        if n == len(s) or (n < len(t) and s[n] < t[n]):
            shared[b] = n
            return a, b
        shared[a] = n
        return b, a

    for r in range(len(runs)):
        advance(r)
    loser = [0] * size
    level = list(range(size))
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        for i, (_, lost) in enumerate(games):
            loser[half + i] = lost
        level = [won for won, _ in games]
    best = level[0]
    while shared[best] >= 0:
        yield best, shared[best]
        advance(best)
        node = (size + best) // 2
        while node:
            best, loser[node] = play(best, loser[node])
            node //= 2


def front_code(keys: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings as shared lengths (u16), lengths of the rests (u16) and the rests, compressed."""
    shared = [0] + [shared_length(a, b, 0) for a, b in zip(keys, keys[1:])] if keys else []
    rests = [k[n:] for k, n in zip(keys, shared)]
    return np.array(shared, "<u2").tobytes(), np.array([len(r) for r in rests], "<u2").tobytes(), zstandard.compress(b"".join(rests), 1)


def front_coded(shared: bytes, sizes: bytes, rests: bytes) -> Iterator[tuple[int, bytes]]:
    at, rests = 0, zstandard.decompress(rests)
    for n, size in zip(np.frombuffer(shared, "<u2").tolist(), np.frombuffer(sizes, "<u2").tolist()):
        yield n, rests[at:at + size]
        at += size


RUNS = "unit int, shared binary, sizes binary, rests binary, befores binary, before_sizes binary, docs binary, starts binary, done binary"
REPEAT = np.dtype([("doc", "<i8"), ("start", "<i4"), ("end", "<i4")])


def _sorted_runs(marked: DataFrame, units: int) -> DataFrame:
    """Per task and unit one sorted run of distinct suffixes, each with what stands before it and its earliest place.

    Later places of a string within the run are repeats already; they travel along in ``done``.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple, tuple[int, int]] = {}
        done: list[tuple[int, int, int]] = []
        held = 0

        def run() -> pa.RecordBatch:
            by_unit: dict[int, list] = {}
            for (key, before, unit), place in first.items():
                by_unit.setdefault(unit, []).append((key, before, *place))
            rows, repeats = [], np.array(done, REPEAT)
            parts = np.array_split(repeats, max(1, len(by_unit)))
            for (unit, entries), part in zip(by_unit.items(), parts):
                entries.sort()
                keys, befores, docs, starts = zip(*entries)
                rows.append((unit, *front_code(list(keys)), zstandard.compress(b"".join(befores), 1), np.array([len(x) for x in befores], "u1").tobytes(),
                             np.array(docs, "<i8").tobytes(), np.array(starts, "<i4").tobytes(), part.tobytes()))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 8)],
                                              names=[f.split()[0] for f in RUNS.split(", ")])

        for ids, texts, places in _chunks(batches):
            s = stretches(texts)
            base = np.searchsorted(s[0], np.arange(len(texts)))
            flagged = [np.frombuffer(p, "<i4").astype(np.int64) for p in places]
            place = np.concatenate(flagged)
            own = np.where(place < 0, -1 - place, place) + np.repeat(base, [len(f) for f in flagged])
            text, start, windows, anchor, h = s[:, own]
            unit = ((h.view(np.uint64) >> np.uint64(20)) % np.uint64(units)).tolist()
            for i, b, n, a, u, crowd in zip(text.tolist(), start.tolist(), windows.tolist(), anchor.tolist(), unit, (place < 0).tolist()):
                doc, t = ids[i], texts[i]
                parts = (((t[a:b + n + SPAN - 1], t[b:a], u), b),) if not crowd else tuple(
                    ((w, b"", hash_unit(w, units)), b + k) for k in range(n) for w in (t[b + k:b + k + SPAN],))
                for key, at in parts:
                    old = first.get(key)
                    size = len(key[0]) + len(key[1])
                    if old is None:
                        first[key] = (doc, at)
                        held += size
                    elif old <= (doc, at):
                        done.append((doc, at, at + size))
                    else:
                        first[key] = (doc, at)
                        done.append((*old, old[1] + size))
            if held + 16 * len(done) > RUN_BYTES:
                yield run()
                first, done, held = {}, [], 0
        if first:
            yield run()

    return marked.mapInArrow(sort, RUNS)


def hash_unit(window: bytes, units: int) -> int:
    return int(gram_hashes(np.frombuffer(window, np.uint8), SPAN)[0] >> np.uint64(20)) % units


def _merge_unit(t: pa.Table) -> Iterator[pa.RecordBatch]:
    """The repeats among all suffixes of one unit."""
    found = [np.frombuffer(x, REPEAT) for x in t["done"].to_pylist()]
    cols = {c: t[c].to_pylist() for c in t.column_names}
    texts, befores = [], []
    for run in range(t.num_rows):
        sizes = np.frombuffer(cols["before_sizes"][run], "u1").astype(np.int64)
        ends = np.cumsum(sizes).tolist()
        text = zstandard.decompress(cols["befores"][run])
        befores.append([text[e - n:e] for e, n in zip(ends, sizes.tolist())])
    docs = np.concatenate([np.frombuffer(x, "<i8") for x in cols["docs"]])
    starts = np.concatenate([np.frombuffer(x, "<i4") for x in cols["starts"]]).astype(np.int64)
    offset = np.cumsum([0] + [len(b) for b in befores])
    at, last = [0] * t.num_rows, [b""] * t.num_rows
    rests = [front_coded(*x) for x in zip(cols["shared"], cols["sizes"], cols["rests"])]

    def reading(r: int) -> Iterator[tuple[int, bytes]]:
        for n, rest in rests[r]:
            last[r] = last[r][:n] + rest
            yield n, rest

    order, group, number = [], [], -1
    for run, same in merge_runs([reading(r) for r in range(t.num_rows)]):
        number += same < GRAM or number < 0
        i = at[run]
        at[run] = i + 1
        order.append(int(offset[run]) + i)
        group.append(number)
        texts.append(befores[run][i] + last[run])
    if order:
        group = np.array(group)
        several = np.bincount(group)[group] > 1  # an anchor with one suffix repeats nowhere
        rows = np.flatnonzero(several)
        where = np.array(order)[rows]
        rows = rows[np.lexsort((starts[where], docs[where]))]
        where = np.array(order)[rows]
        found.append(repeated_windows([texts[i] for i in rows], docs[where], starts[where]))
    out = np.concatenate(found)
    yield pa.RecordBatch.from_arrays([pa.array(out[c]) for c in REPEAT.names], names=list(REPEAT.names))


def repeated_windows(texts: list[bytes], docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Runs of windows that also stand in an earlier text.

    All texts hold whole windows with one anchor each. They come in the order of
    their anchors' places for equal anchors, which is then also that of equal windows.
    Windows are told apart by a 64-bit hash.
    """
    if not texts:
        return np.zeros(0, REPEAT)
    size = np.array([len(x) for x in texts])
    h = gram_hashes(np.frombuffer(b"".join(texts), np.uint8), SPAN)
    text = np.repeat(np.arange(len(texts)), size)[:len(h)]
    place = np.arange(len(h)) - (np.cumsum(size) - size)[text]
    whole = place + SPAN <= size[text]
    h, text, place = h[whole], text[whole], place[whole]
    again = np.ones(len(h), bool)
    again[np.unique(h, return_index=True)[1]] = False
    text, place = text[again], place[again]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(new)
    out = np.zeros(len(first), REPEAT)
    out["doc"], out["start"] = docs[text[first]], starts[text[first]] + place[first]
    out["end"] = starts[text[first]] + place[np.append(first[1:], len(text))[:len(first)] - 1] + SPAN
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowded: int = CROWDED) -> DataFrame:
    """Every document without the passages of at least ``SPAN`` bytes that occur earlier.

    Returns ``doc_id``, ``n_bytes`` (UTF-8 length before), ``removed`` (start and end of each maximal
    removed run) and ``kept`` (the remaining bytes). A cut may fall inside a character. Matches
    never cross documents; overlaps count; all strings are judged on the input. Null
    texts are empty. Ids must be unique and not null.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = written(_repeated_anchors(docs, n, crowded), "repeated-anchors")
    total = marks.agg(F.sum(F.length("places") / 4)).first()[0] or 0
    units = max(n, int(total // UNIT))
    repeats = (_sorted_runs(docs.join(marks, "doc_id"), units).repartition("unit").sortWithinPartitions("unit")
               .mapInArrow(grouped(1, _merge_unit), "doc long, start int, end int"))
    spans = repeats.groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("repeats"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for doc, text, repeats in zip(b.column(0).to_pylist(), b.column(1), b.column(2)):
                data = (text.as_py() or "").encode()
                gone = []
                if repeats.is_valid:
                    pair = repeats.values.flatten()
                    start, end = pair[0].to_numpy(), pair[1].to_numpy()
                    order = np.argsort(start, kind="stable")
                    start, end = start[order], np.maximum.accumulate(end[order])
                    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
                    gone = list(zip(start[new].tolist(), end[np.append(new[1:], len(start)) - 1].tolist()))
                edges = [0, *(x for span in gone for x in span), len(data)]
                rows.append((doc, len(data), [{"start": s, "end": e} for s, e in gone],
                             b"".join(data[s:e] for s, e in zip(edges[::2], edges[1::2]))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])), pa.binary()))],
                    names=["doc_id", "n_bytes", "removed", "kept"])

    return docs.join(spans, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "repeats").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of every stored document when passages of 100 bytes that occur earlier are removed."""
    return remove_repeats(read(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whole_characters(kept: Column) -> Column:
    """UTF-8 bytes as text, without characters of which a cut left only a part.

    Spark does this itself, so a task that cuts texts needs no second Python process to decode them.
    """
    text = kept.cast("string")
    whole = F.regexp_replace(F.decode(kept, "ISO-8859-1"), f"({WHOLE})|[\\x80-\\xFF]", "$1")  # one letter per byte
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(whole, "ISO-8859-1").cast("string"))

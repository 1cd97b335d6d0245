"""The corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import os
import random
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import brute

from panelyard.llm import (decontamination, embeddings, graph, language, packing, revisits, sharding, simhash, suffixes, token_store,
                           tokens, toxicity)
from panelyard.session import fresh_dir

ROWS = brute.made_up_rows()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, brute.SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], brute.SCHEMA)


def test_piecewise_encoding_equals_whole_texts():
    encode = tokens.TextEncoder(tokens.tokenizer_path())
    assert encode.by_piece
    for text in [t for _, t, *_ in ROWS if t] + ["<|endoftext|> a<|ENDOFTEXT|>b", "don'T İs ΣΑΣ ., x.,y É.", "中文 字. ½\x1c\x85b"]:
        assert encode(text) == encode.whole(text)
    assert not tokens.TextEncoder(tokens.tokenizer_path("byte_bpe_50k.json")).by_piece


@pytest.mark.parametrize("values", [[], [5], [7] * 256, [2**32 - 1, 0] * 700, list(range(3000))])
def test_blocks_round_trip(values):
    values = np.array(values, np.uint32)
    data = token_store.pack_blocks(values)
    assert (token_store.unpack_blocks(data) == values).all()
    assert (token_store.unpack_blocks(data, 100, 700) == values[100:700]).all()


def test_token_store_round_trip(spark, docs, empty):
    path = fresh_dir(spark, "test-tokens")
    token_store.write_tokens(docs, path, tokens.tokenizer_path(), end_id=2)
    stored = {r.doc_id: r for r in token_store.read_tokens(spark, path).collect()}
    encode, start = tokens.TextEncoder(tokens.tokenizer_path()), 0
    for doc, text, *_ in sorted(ROWS, key=lambda r: r[0]):
        ids = (encode.whole(text) if text else b"") + b"\2\0\0\0"
        assert (stored[doc].start, bytes(stored[doc].ids)) == (start, ids)
        start += len(ids) // 4
    path = fresh_dir(spark, "test-tokens")
    token_store.write_tokens(empty, path, tokens.tokenizer_path(), end_id=2)
    assert token_store.read_tokens(spark, path).count() == 0


def test_packing_places_every_piece_once(docs, empty):
    rows = packing.pack_documents(docs, tokens.tokenizer_path(), end_id=0, limit=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    encode = tokens.TextEncoder(tokens.tokenizer_path())
    for doc, text, *_ in ROWS:
        pieces = sorted(by_doc[doc], key=lambda r: r.piece)
        assert b"".join(bytes(p.ids) for p in pieces) == (encode.whole(text) if text else b"") + bytes(4)
        assert all(p.length == 64 for p in pieces[:-1]) and all(p.start == 64 * p.piece for p in pieces)
        assert all(p.ids_crc32 == zlib.crc32(p.ids) for p in pieces)
    for held in by_sequence.values():
        ends = [o + n for o, n in sorted(held)]
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(empty, tokens.tokenizer_path(), end_id=0).count() == 0


@pytest.mark.parametrize("pieces", [3_000, 50_000])
def test_patterns_place_a_large_share_of_the_pieces(pieces):
    lengths = np.clip(np.random.default_rng(1).normal(700, 250, pieces).astype(int), 1, 2047)
    counts = np.bincount(lengths, minlength=2049)
    patterns = packing.length_patterns(counts)
    fitted = packing.fit_repeats(patterns, counts)
    whole = packing.whole_repeats(patterns, fitted)
    assert abs(whole.sum() - fitted.sum()) <= 1 and (np.abs(whole - fitted) < 1.001).all()
    rest = []
    best_fit, packing.best_fit = packing.best_fit, lambda left: rest.append(left.sum()) or best_fit(left)
    try:
        plan = packing.packing_plan(counts)
    finally:
        packing.best_fit = best_fit
    assert rest[0] < pieces / 2
    assert sum(n for _, n in plan) <= 1.01 * np.ceil(lengths.sum() / 2048) + 1


def test_packing_plan_is_close_to_the_bound():
    rng = np.random.default_rng(0)
    counts = np.bincount(np.minimum(rng.gamma(2, 300, 50_000).astype(int) + 1, 2048), minlength=2049)
    plan = packing.packing_plan(counts)
    used = Counter()
    for lengths, n in plan:
        assert sum(lengths) <= 2048
        for length in lengths:
            used[length] += n
    assert all(used[n] == c for n, c in enumerate(counts))
    assert sum(n for _, n in plan) <= 1.002 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_shards_are_contiguous_and_balanced(spark, empty):
    rng = random.Random(1)
    rows = [(i, rng.randint(1, 500), "x", 3) for i in range(3000)]
    out = sharding.balanced_shards(spark.createDataFrame(rows, "id long, size long, shard string, part int"), "id", "size", 7)
    placed = sorted(out.select("id", "size", "shard", "slot").collect())
    assert [p.shard for p in placed] == sorted(p.shard for p in placed)
    for k in range(7):
        own = [p for p in placed if p.shard == k]
        assert [p.slot for p in own] == list(range(len(own)))
        assert abs(sum(p.size for p in own) - sum(r[1] for r in rows) / 7) <= 500
    assert sharding.balanced_shards(empty.select("doc_id", F.lit(1).alias("size")), "doc_id", "size", 7).count() == 0


def test_fingerprint_groups(docs, empty):
    prints = {r[0]: brute.fingerprint(r[1]) for r in ROWS}
    lowest = brute.components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {d: (f"{p:016x}", lowest[d]) for d, p in prints.items()}
    assert simhash.near_duplicates(empty).count() == 0


def test_crowded_keys_lose_no_link(spark):
    rng = random.Random(2)
    prints = {0}
    for start in [rng.getrandbits(64) for _ in range(3)]:
        prints |= {start ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}) for _ in range(60)}
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    want = brute.components(signed | {}, lambda a, b: (a ^ b).bit_count() <= 3 or ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    groups = defaultdict(set)
    for p, low in want.items():
        groups[low].add(signed[p])
    fps = spark.createDataFrame([(s,) for s in signed.values()], "fp long")
    for large in (4096, 10):
        got = defaultdict(set)
        for r in graph.connected_components(simhash.near_links(fps, 3, large), "a", "b").collect():
            got[r.component].add(r.node)
        assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_benchmark_overlap(spark, docs, empty):
    long = next(r[1] for r in ROWS if r[1] and len(r[1]) > 1000)
    items = [(1, "É é"), (2, None), (3, ""), (10, "x"), (11, long[200:500]), (12, long[200:500]), (13, ROWS[5][1].upper())]
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = brute.benchmark_overlap(ROWS, items)
    got = decontamination.benchmark_hits(docs, bench).withColumn("n_hit", decontamination.covered_words(F.col("spans")))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want
    assert decontamination.benchmark_hits(empty, bench).count() == 0
    assert {r.n_words for r in decontamination.benchmark_hits(docs, bench.limit(0)).collect()} == {w[0] for w in want.values()}


@pytest.mark.parametrize("crowded", [suffixes.CROWDED, 4])
def test_repeats_are_removed(docs, crowded):
    got = {r.doc_id: (r.n_bytes, r.n_bytes - len(r.kept), len(r.removed), bytes(r.kept))
           for r in suffixes.remove_repeats(docs, crowded=crowded).collect()}
    assert got == brute.without_repeats(ROWS)


def test_no_repeats_in_an_empty_table(empty):
    assert suffixes.remove_repeats(empty).count() == 0


def test_characters_that_a_cut_split_are_left_out(spark, capsys):
    """Spark decodes what a cut left, without a Python process of its own."""
    rng = random.Random(6)
    text = "aé\u07ff\u0800€\ud7ff\ue000\uffff\U00010000😀\U0010ffff\n\0".encode()
    parts = [b"", text, *(text[i:] + text[:j] for i in range(len(text)) for j in range(len(text)))]
    parts += [bytes(rng.choices(text + b"\xc0\xc1\xed\xa0\xf5\xff$\\", k=30)) for _ in range(2000)]
    df = spark.createDataFrame([*enumerate(map(bytearray, parts)), (len(parts), None)], "i int, kept binary")
    got = df.repartition(4).select("i", suffixes.whole_characters(F.col("kept")).alias("text"))
    assert dict(got.collect()) == dict(enumerate([*(p.decode("utf-8", "ignore") for p in parts), None]))
    got.explain()
    assert "Python" not in capsys.readouterr().out


def test_runs_merge_in_order():
    rng = random.Random(3)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 8))) for _ in range(rng.randint(0, 30))) for _ in range(5)]
    at, out = [0] * 5, []
    for run, shared in suffixes.merge_runs([suffixes.front_coded(*suffixes.front_code(r)) for r in runs]):
        out.append(runs[run][at[run]])
        at[run] += 1
        assert len(out) == 1 or suffixes.shared_length(out[-2], out[-1], 0) == shared
    assert out == sorted(sum(runs, []))


def test_toxicity_on_held_out_texts(spark, docs):
    # Invented words stand in for toxic ones.
    rng = random.Random(4)
    rows = []
    for i in range(900):
        words = brute.sentence(rng, rng.randint(20, 200)).split()
        bad = i % 3 == 0
        for _ in range(4 * bad):
            words.insert(rng.randrange(len(words)), rng.choice(["grobnik", "flurch", "zwadde"]))
        rows.append((" ".join(words), int(bad)))
    model = toxicity.fit([t for t, _ in rows[:600]], [y for _, y in rows[:600]])
    assert np.mean([(model.score(t) >= 0.5) == y for t, y in rows[600:]]) > 0.97
    scores = [r[0] for r in docs.select(toxicity.score_text(model, F.col("text"))).collect()]
    assert len(scores) == len(ROWS) and all(0 <= s < 0.5 for s in scores)
    assert toxicity.fit(["a b"], [0]).score("a b") < 0.5 and toxicity.fit([], []).score(None) < 0.5


def test_language_on_held_out_texts(spark, docs, empty):
    rng = random.Random(5)
    parts = {"aa": ["the", "ing", "wh"], "bb": ["sch", "und", "ei"], "cc": ["que", "é", "oi"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30)), k) for i, k in enumerate(list(parts) * 100)]
    table = spark.createDataFrame(rows[:200] + [(900, None, "aa"), (901, "12", None)], "doc_id long, text string, lang string")
    model = language.train(table)
    assert all(model.predict(t)[0] == k for _, t, k in rows[200:])
    assert model.predict(None) == model.predict("12 !") == model.predict("½ ² ①") == ("und", 0.0)
    got = docs.select(language.identify(model, F.col("text")).alias("found")).select("found.*").collect()
    assert len(got) == len(ROWS) and all(0 <= r.score <= 1 for r in got)
    nothing = language.train(empty.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
    assert nothing.predict("some text") == ("und", 0.0)


def test_near_vectors(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(400):
        if i % 4 == 0 or i < 4:
            base = rng.standard_normal(16)
        rows.append((i, (base + rng.standard_normal(16) * 0.07).tolist(), i // 8 % 3))
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] + [1.0] * 15, 1),
             (1004, rows[0][1], None), (1005, rows[0][1], 0), (1006, rows[0][1], 0), (1007, [1.0], 0), (1008, [], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def unit(v):
        x = np.array(v if v else [0.0], dtype=float)
        return x / np.linalg.norm(x) if np.isfinite(x).all() and x.any() else None

    nodes = {i: (unit(v), label) for i, v, label in rows}

    def linked(a, b):
        return (a[0] is not None and b[0] is not None and a[1] is not None and a[1] == b[1] and len(a[0]) == len(b[0])
                and a[0] @ b[0] >= 0.98)

    lowest = brute.components(nodes, linked)
    want = {i: (sum(linked(x, y) for j, y in nodes.items() if j != i), lowest[i]) for i, x in nodes.items()}
    assert {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(df).collect()} == want
    assert embeddings.near_vectors(df.limit(0)).count() == 0


def test_benchmark_passages_in_long_texts(spark):
    """Passages are found wherever they lie to the borders of the compared stretches."""
    n, passage = decontamination.STRETCH, [f"p{i}" for i in range(13)]
    places = [0, n - 14, 2 * n - 13, 3 * n - 6, 4 * n - 1, 5 * n]
    words = [f"w{i}" for i in range(5 * n + 13)]
    for at in places:
        words[at:at + 13] = passage
    df = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:n]))], "doc_id long, text string")
    bench = spark.createDataFrame([("a", " ".join(passage)), ("b", "p3 P4")], "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.benchmark_hits(df, bench).collect()}
    assert [tuple(s) for s in got[1].spans] == sorted([(p + 1, 13) for p in places] + [(p + 4, 2) for p in places])
    assert got[1].items == ["a", "b"] and got[1].n_words == len(words) and len(got[2].spans) == 4


def test_labels_of_one_class_find_nothing_toxic():
    for label in (0, 1):
        model = toxicity.fit([text or "" for _, text, *_ in ROWS], [label] * len(ROWS))
        assert max(model.score(text) for _, text, *_ in ROWS) < 0.5


def test_benchmark_passages_in_greek_capitals(spark):
    text = " ".join(f"ΟΔΟΣ.{c}Β" for c in "ΑΓΔΕΖΗΘ")
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = decontamination.benchmark_hits(df, df.withColumnRenamed("doc_id", "item_id")).first()
    assert (got.n_words, [tuple(s) for s in got.spans], got["items"]) == (14, [(1, 13), (2, 13)], ["1"])


def test_weaker_links_between_groups_of_close_copies(spark):
    rng = np.random.default_rng(8)

    def turned(v, cosine):
        x = rng.standard_normal(64)
        x -= x @ v * v
        return cosine * v + np.sqrt(1 - cosine ** 2) * x / np.linalg.norm(x)

    rows = []
    for _ in range(20):
        first = turned(np.eye(64)[0], 0)
        for centre in (first, turned(first, 0.986)):
            rows += [turned(centre, 0.9995) for _ in range(30)]
    x = np.stack(rows)
    linked = x @ x.T >= 0.98
    np.fill_diagonal(linked, False)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_vectors(df).collect()}
    assert got == {i: (int(linked[i].sum()), i // 60 * 60) for i in range(len(rows))}


def test_revisits_take_the_latest_earlier_response(spark):
    # Made-up captures of invented hosts.
    def row(i, url, at, status, tag, body=None):
        return i, url, at, status, {"etag": tag, "content-type": "a" if body else "b"} if tag else None, body

    rows = [row(1, "http://a.example/x?b=1&a=2", 10, 200, "t1", "old"), row(2, "https://www.A.example:443/x/?a=2&b=1#f", 20, 200, "t2", "new"),
            row(3, "a.example/x?a=2&b=1&utm_s=9", 20, 304, "W/t2"), row(4, "http://a.example/x?a=2&b=1", 15, 304, "t1"),
            row(5, "http://a.example/x?a=2&b=1", 30, 304, "t1"), row(6, "http://a.example/x?a=2&b=1", 5, 304, "t1"),
            row(7, "http://a.example/x?a=2&b=1", 31, 304, None), row(8, None, 31, 304, "t1"), row(9, "http://a.example/X", 40, 304, "t1")]
    df = spark.createDataFrame(rows, "record_id long, url string, captured_at int, status int, headers map<string,string>, body string")
    got = {r.record_id: (r.outcome, r.source_id, r.body) for r in revisits.resolve_revisits(df).collect()}
    assert got == {3: ("resolved", 2, "new"), 4: ("resolved", 1, "old"), 5: ("changed", None, None), 6: ("missing", None, None),
                   7: ("unvalidated", 2, "new"), 8: ("missing", None, None), 9: ("missing", None, None)}
    merged = revisits.resolve_revisits(df).where("record_id = 3").first().headers
    assert merged == {"etag": "W/t2", "content-type": "a"}
    assert revisits.resolve_revisits(df.limit(0)).count() == 0

"""Vector codes, source comparison and secret scans against plain-Python versions, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

import brute

from panelyard.llm import secret_scan, term_divergence, vector_codes
from panelyard.session import fresh_dir


def stored(spark, name, rows, schema):
    """A folder with one stored table."""
    base = fresh_dir(spark, "test-tables")
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


VECTORS = "vec_id long, embedding array<float>, label int, position int, entry string, id int"


def coded(rows, parts=8, entries=16, rounds=6):
    """Lloyd's rounds over all parts at once, in Python integers."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[:2])
    if not kept:
        return Counter()
    width = len(kept[0][1]) // parts
    whole = [[int(np.floor(4096 * float(np.float32(x)))) for x in r[1]] for r in kept]
    own = [[v[p * width:(p + 1) * width] for v in whole] for p in range(parts)]
    books = [own[p][:entries] for p in range(parts)]

    def assigned(p):
        away = [[sum((a - b) ** 2 for a, b in zip(part, e)) for e in books[p]] for part in own[p]]
        return [(d.index(min(d)), min(d)) for d in away]

    for _ in range(rounds):
        for p in range(parts):
            members = defaultdict(list)
            for part, (e, _) in zip(own[p], assigned(p)):
                members[e].append(part)
            books[p] = [[sum(c) // len(members[e]) for c in zip(*members[e])] if e in members else old
                        for e, old in enumerate(books[p])]
    last = [assigned(p) for p in range(parts)]
    errors = [sum(last[p][i][1] for p in range(parts)) for i in range(len(kept))]
    by_label = Counter()
    for r, e in zip(kept, errors):
        by_label[r[2]] += e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return Counter((r[0], "".join(f"{last[p][i][0]:02x}" for p in range(parts)), errors[i], by_label[r[2]], digest)
                   for i, r in enumerate(kept))


def made_up_vectors(n):
    rng = np.random.default_rng(1)
    rows = [(int(i), rng.normal(size=16).astype(np.float32).tolist(), int(i % 3) or None, 1, "e", 2) for i in rng.permutation(n)]
    same = [(1000 + i, rows[0][1], 7, 1, "e", 2) for i in range(n)]  # half of all rows are copies
    odd = [None, [], [float("nan")] * 16, [None] + [0.5] * 15, [float("inf")] * 16]
    return rows + same + rows[:2] + [(-1 - i, v, 1, None, None, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("rows", [made_up_vectors(120), made_up_vectors(5), made_up_vectors(0), []])
def test_vector_codes(spark, rows):
    got = vector_codes.coded_embeddings(spark, stored(spark, "embeddings", rows, VECTORS))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert Counter(map(tuple, got.collect())) == coded(rows)


def test_parts_stay_with_their_owners(spark):
    members = vector_codes._first_members(
        spark.createDataFrame([([float(i)] * 8,) for i in range(50)], "v array<float>"), np.zeros((8, 2, 1), np.int64), 8)
    members.write.option("path", fresh_dir(spark, "test-members")).bucketBy(8, *vector_codes.HOME).saveAsTable("settled_parts")
    table = spark.table("settled_parts")
    spark.sql("DROP TABLE settled_parts")
    plan = vector_codes._moves(table, np.zeros((8, 2, 1), np.int64))._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan


def compared(rows, top):
    """Source pairs and telling terms, term by term."""
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
        groups[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for (lang, source), counts in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]
        others = {s: c for (other, s), c in groups.items() if other == lang}

        def share(c):
            return {t: 1 + 10 ** 9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}

        p, whole = share(counts), share(sum(others.values(), Counter()))
        pairs = []
        for other, c in others.items():
            q = share(c)
            if other != source:
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other))
        terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if counts[t] and p[t] > whole[t]]
        for part, ranked in (("pair", pairs), ("term", sorted(terms, key=lambda r: (r[0], r[1].encode()))[:top])):
            out += [(lang, source, part, item, -v, k + 1)
                    for k, (v, item) in enumerate(sorted(ranked, key=lambda r: (r[0], r[1].encode())))]
    return Counter(out)


def made_up_sources():
    rng = random.Random(2)
    rows = [(i, brute.sentence(rng, rng.choice([0, 3, 40, 400])), rng.choice(["aa", "bb", None]), rng.choice("stuvw")) for i in range(80)]
    return rows + [(i, t, "aa", "s") for i, t, *_ in brute.made_up_rows()] + [(900, None, "cc", None), (901, "one", "cc", "é"), (902, "x", None, "")]


@pytest.mark.parametrize("rows", [made_up_sources(), []])
@pytest.mark.parametrize("block", [term_divergence.BLOCK, 20])
def test_sources_compared(spark, rows, block, monkeypatch):
    monkeypatch.setattr(term_divergence, "BLOCK", block)
    got = term_divergence.source_divergence(spark, stored(spark, "documents", rows, "doc_id long, text string, lang string, source string"))
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, got.collect())) == compared(rows, 200)


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(term_divergence, "STRETCH", 7)
    text = "Été word1word  a-" + "x" * 30 + " end"
    assert sum(term_divergence._stretches(text), []) == ["Été".encode(), b"word", b"word", b"a", b"x" * 30, b"end"]


def known_secrets(text):
    """The known forms as the patterns state them, lengths checked afterwards."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_secrets(spark):
    # All credentials here are made up for the test.
    rng = random.Random(3)
    letters = secret_scan.ENCODINGS[7]
    hidden = {100 + i: "".join(rng.choices(letters, k=rng.choice([40, 44, 64]))) for i in range(20)}
    rows = [(i, f"{brute.sentence(rng, 300)} {s} {brute.sentence(rng, 5)}") for i, s in hidden.items()]
    forms = ['é PassWord" : "abcdefghijkl', "secret=token:abcdefghijklmnop", "token=short password = a.b/c+d=e-f_g", "ſecret=abcdefghijklmnop",
             "AKIA" + "B7" * 8, "AKIA" + "B" * 13, "xAKIAAKIA" + "9" * 12, "0123456789abcdef", "0123456789abcde", "api_key='" + "ab12" * 10,
             "-" * 40, "an_ordinary_long_name_of_some_component", "", None]
    rows += list(enumerate(forms)) + [r[:2] for r in brute.made_up_rows()] + rows[:1]
    got = secret_scan.document_secrets(spark, stored(spark, "documents", rows, "doc_id long, text string")).collect()
    want = []
    for i, text in rows:
        known = known_secrets(text or "")
        kinds = Counter(k for _, k, _ in known)
        listed = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in known)
        want.append((i, kinds[0], kinds[1], kinds[2], hashlib.sha256(listed.encode()).hexdigest()))
        for r in got:
            if r.doc_id == i and i in hidden:
                assert r.spans == f"random:{text.index(hidden[i])}:{text.index(hidden[i]) + len(hidden[i])}"
            elif r.doc_id == i and (text or "") in forms:
                assert r.spans == listed
    assert Counter(tuple(r)[:5] for r in got) == Counter(want)


def test_no_secrets_in_an_empty_table(spark):
    assert secret_scan.document_secrets(spark, stored(spark, "documents", [], "doc_id long, text string")).count() == 0


def test_false_discoveries_are_bounded():
    # 990 strings at even odds and 10 at one in a million: only the ten are reported.
    assert secret_scan.least_steps([(5, 3, 990), (5, 60, 10)], 0.01) == {5: 40}
    assert secret_scan.least_steps([(5, 3, 990)], 0.01)[5] > 3

"""Plain-Python versions of the corpus operators, and made-up documents to compare them on."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash

SCHEMA = "doc_id long, text string, id string, fp int, part int, start string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice(["ka", "Lo", "mé", "ti", "ru", "x"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words)) + "."


def made_up_rows(seed: int = 0) -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, periodic and very long texts, nulls and empties.

    The columns after the text only serve to clash with names that operators use inside.
    """
    rng = random.Random(seed)
    shared, base = sentence(rng, 60), sentence(rng, 120)
    texts = [None, "", " \t\n", "x", "É é", base, base, base.replace("ka", "ti", 1), base + " end", base.upper()]
    texts += [sentence(rng, n) for n in (1, 2, 5, 40, 300)] + [sentence(rng, 20) + shared + sentence(rng, 20) for _ in range(4)]
    texts += ["abc, " * 200, "abc, " * 90, sentence(rng, 20_000), "a" * 350, shared[3:150], None, ""]
    ids = rng.sample(range(1000), len(texts))
    return [(i, t, "7", 1, 2, "s") for i, t in zip(ids, texts)]


def fingerprint(text: str | None) -> int:
    w = (text or "").encode().lower().split()
    grams = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(nodes: dict, linked) -> dict:
    """Smallest key reachable from each key, trying every pair."""
    lowest = {k: k for k in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if lowest[a] < lowest[b] and linked(nodes[a], nodes[b]):
                    lowest[b], changed = lowest[a], True
    return lowest


def without_repeats(rows: list[tuple], span: int = 100) -> dict:
    """Per id: bytes, bytes removed, removed runs, kept bytes."""
    seen, out = set(), {}
    for doc, text in sorted(r[:2] for r in rows):
        b = (text or "").encode()
        gone = [False] * len(b)
        for i in range(len(b) - span + 1):
            if b[i:i + span] in seen:
                gone[i:i + span] = [True] * span
            seen.add(b[i:i + span])
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (len(b), sum(gone), runs, bytes(x for x, g in zip(b, gone) if not g))
    return out


WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def benchmark_overlap(rows: list[tuple], items: list[tuple], window: int = 13) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = _words(text)
        for k in range(max(1, len(w) - window + 1)) if w else []:
            windows.setdefault(tuple(w[k:k + window]), set()).add(str(item))
    out = {}
    for doc, text in (r[:2] for r in rows):
        w, hit, found = _words(text), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if items_of := windows.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    found |= items_of
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()

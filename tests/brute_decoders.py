"""Plain-Python decoders, written straight from the rules, to check the Spark jobs row by row."""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict

NUM = re.compile(r"^[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))$")
INDEX = re.compile(r"^[0-9]{1,9}$")
INT_TEXT = re.compile(r"^[+-]?[0-9]+$")


def num(x):
    if x is None or isinstance(x, bool):
        return None
    if isinstance(x, (int, float)):
        return None if isinstance(x, float) and math.isnan(x) else float(x)
    s = str(x).strip()
    return float(s) if NUM.match(s) else None


def year(x):
    d = num(x)
    if d is None or math.isinf(d) or d != math.floor(d) or abs(d) >= 2 ** 31:
        return None
    return int(d)


def _load(body):
    if body is None:
        return None
    try:
        return json.loads(body)
    except ValueError:
        return None


def who(rows, countries):
    out = []
    for r in rows:
        if r["source"] != "who" or r["status"] != 200:
            continue
        j = _load(r["body"])
        recs = j.get("value") if isinstance(j, dict) else None
        if not isinstance(recs, list):
            continue
        keys = set()
        for rec in recs:
            if isinstance(rec, dict):
                keys |= set(rec)
        pick = lambda a, b: a if a in keys else (b if b in keys else None)
        ck, yk, vk = pick("SpatialDim", "SpatialDimKey"), pick("TimeDim", "TimeDimKey"), pick("NumericValue", "Value")
        if not (ck and yk and vk):
            continue
        for rec in recs:
            code, y, v = rec.get(ck), year(rec.get(yk)), num(rec.get(vk))
            if y is None or v is None or code not in countries:
                continue
            out.append((r["payload_id"], r["indicator"], countries[code], y, v))
    return out


def _wb_state(r):
    if r["status"] != 200:
        return 2
    j = _load(r["body"])
    if not isinstance(j, list):
        return 2
    if len(j) < 2 or not isinstance(j[1], list) or not j[1]:
        return 1
    return 0


def worldbank(rows, countries):
    reqs = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["source"] == "worldbank":
            reqs[(r["run_id"], r["indicator"])][r["page"]].append(r)
    out = []
    for (run_id, ind), pages in reqs.items():
        read, page, lost = [], 1, False
        while page in pages:
            state = max(_wb_state(r) for r in pages[page])
            if state == 2:
                lost = True
                break
            if state == 1:
                break
            read.extend(pages[page])
            page += 1
        if lost:
            continue
        for r in read:
            for rec in _load(r["body"])[1]:
                if not isinstance(rec, dict):
                    continue
                code = rec.get("countryiso3code")
                v = num(rec.get("value"))
                if v is None or code not in countries:
                    continue
                out.append((run_id, ind, countries[code], year(rec.get("date")), v, r["page"]))
    return out


def _cube(body):
    j = _load(body)
    try:
        obs = j["data"]["dataSets"][0]["observations"]
        dims = j["data"]["structures"][0]["dimensions"]["observation"]
    except (TypeError, KeyError, IndexError):
        return None, None
    if not isinstance(obs, dict) or not isinstance(dims, list):
        return None, None
    return obs, dims


def _pos(dims, ident):
    for i, d in enumerate(dims):
        if d.get("id") == ident:
            return i
    return None


def _code(dims, pos, part):
    if pos is None or part is None or not INDEX.match(part):
        return None
    values = dims[pos].get("values") or []
    i = int(part)
    return values[i].get("id") if i < len(values) else None


def _rows(r, countries, kind):
    """(country, year, label, value, bad) rows of one cube; kind is sha, body_weight or ptr."""
    obs, dims = _cube(r["body"])
    if obs is None:
        return []
    area, time = _pos(dims, "REF_AREA"), _pos(dims, "TIME_PERIOD")
    if area is None or time is None:
        return []
    label = None
    if kind == "body_weight":
        for i, d in enumerate(dims):
            ids = {v.get("id") for v in d.get("values") or []}
            if d.get("id") not in ("REF_AREA", "TIME_PERIOD") and ids & {"MSRD", "SR"}:
                label = i
    elif kind == "ptr":
        cands = [(i, {v.get("id") for v in d.get("values") or []}) for i, d in enumerate(dims)
                 if d.get("id") not in ("REF_AREA", "TIME_PERIOD")]
        both = [i for i, ids in cands if {"AW67", "_Z"} <= ids]
        either = [i for i, ids in cands if ids & {"AW67", "_Z"}]
        label = both[0] if both else (either[0] if either else None)
    out = []
    for key, vals in obs.items():
        parts = key.split(":")
        if kind == "sha":
            a_part, t_part = parts[0], parts[-1]
        else:
            a_part = parts[area] if area < len(parts) else None
            t_part = parts[time] if time < len(parts) else None
        a_code, period = _code(dims, area, a_part), _code(dims, time, t_part)
        if a_code is None or period is None:
            continue
        first = vals[0] if isinstance(vals, list) and vals else None
        if first is None:
            continue
        code = None
        if label is not None:
            l_part = parts[label] if label < len(parts) else None
            if kind == "body_weight" and not (l_part is not None and re.match(r"^\s*[+-]?[0-9]+\s*$", l_part)):
                continue
            code = _code(dims, label, l_part)
        if a_code not in countries:
            continue
        if kind == "sha" and (len(parts) != len(dims) or any(_code(dims, i, p) is None for i, p in enumerate(parts))):
            continue
        v = num(first)
        bad = not INT_TEXT.match(period.strip())
        out.append((countries[a_code], None if bad else int(period.strip()), code, v, bad))
    return out


def health_accounts(rows, countries):
    resp = {}
    for r in rows:
        if r["source"] == "sdmx" and r["dataset"] == "sha" and r["status"] == 200:
            resp[r["payload_id"]] = (r, _rows(r, countries, "sha"))
    usable = {pid: v for pid, v in resp.items() if v[1] and not any(x[4] for x in v[1])}
    chosen = {}
    for r, _ in usable.values():
        k = (r["run_id"], r["indicator"])
        chosen[k] = min(chosen.get(k, r["candidate_rank"]), r["candidate_rank"])
    out = []
    for r, rs in usable.values():
        if chosen[(r["run_id"], r["indicator"])] == r["candidate_rank"]:
            out += [(r["run_id"], r["indicator"], r["candidate_rank"], c, y, v) for c, y, _, v, _ in rs]
    return out


def labelled(rows, countries, dataset):
    out = []
    for r in rows:
        if r["source"] != "sdmx" or r["dataset"] != dataset or r["status"] != 200:
            continue
        rs = _rows(r, countries, dataset)
        if any(x[4] for x in rs):
            continue
        for c, y, code, v, _ in rs:
            if dataset == "body_weight":
                kind = {"MSRD": "measured", "SR": "self_reported"}.get(code, code.lower() if code else "unknown")
                ind = "obesity_or_overweight_population_" + kind
            else:
                ind = {"AW67": "ptr_aw67", "_Z": "ptr_total"}.get(code, "ptr_other")
            out.append((r["payload_id"], c, y, ind, v))
    return out


def label_dimensions(rows):
    out = []
    for r in rows:
        if r["source"] != "sdmx" or r["dataset"] not in ("body_weight", "ptr"):
            continue
        obs, dims = _cube(r["body"])
        if obs is None:
            continue
        others = [(i, d.get("id"), {v.get("id") for v in d.get("values") or []}) for i, d in enumerate(dims)
                  if d.get("id") not in ("REF_AREA", "TIME_PERIOD")]
        if r["dataset"] == "body_weight":
            hits = [name for _, name, ids in others if ids & {"MSRD", "SR"}]
            label = hits[-1] if hits else None
        else:
            both = [name for _, name, ids in others if {"AW67", "_Z"} <= ids]
            either = [name for _, name, ids in others if ids & {"AW67", "_Z"}]
            label = both[0] if both else (either[0] if either else None)
        out.append((r["payload_id"], r["dataset"], label))
    return out


def flatten(rows):
    out = []
    for r in rows:
        if r["source"] != "sdmx":
            continue
        obs, dims = _cube(r["body"])
        if obs is None:
            continue
        for key, vals in obs.items():
            parts = key.split(":")
            valid = len(parts) == len(dims) and all(
                INDEX.match(p) and int(p) < len(d.get("values") or []) for p, d in zip(parts, dims))
            codes = {d["id"]: d["values"][int(p)]["id"] for p, d in zip(parts, dims)} if valid else None
            first = vals[0] if isinstance(vals, list) and vals else None
            out.append((r["payload_id"], key, codes, num(first), valid))
    return out


def candidate_report(rows, countries):
    by_pair = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["source"] == "sdmx" and r["dataset"] == "sha":
            by_pair[(r["run_id"], r["indicator"])][r["candidate_rank"]].append(r)
    out = []
    for (run_id, ind), ranks in by_pair.items():
        states, kept = {}, {}
        for rank, resp in ranks.items():
            best, n = 0, 0
            for r in resp:
                parsed = r["status"] == 200 and _cube(r["body"])[0] is not None
                rs = _rows(r, countries, "sha") if r["status"] == 200 else []
                if rs and not any(x[4] for x in rs):
                    best, n = 2, n + len(rs)
                elif parsed:
                    best = max(best, 1)
            states[rank], kept[rank] = best, n
        usable = [k for k, v in states.items() if v == 2]
        chosen = min(usable) if usable else None
        out.append((run_id, ind, chosen, len(ranks), sum(1 for v in states.values() if v == 0),
                    sum(1 for v in states.values() if v == 1), kept[chosen] if chosen is not None else 0))
    return out

"""The status of fetch runs against a plain count over all responses, whatever the order of arrival."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from panelyard.session import fresh_dir
from panelyard.streaming import fetch_status
from payload_fixtures import payloads_df
from test_jobs import _split_payloads


def whole(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, (dict, list)) else None


def counted(rows):
    series = defaultdict(list)
    for r in rows:
        series[r["run_id"], r["source"], r["dataset"], r["indicator"]].append(r)
    out = set()
    for key, own in series.items():
        good = [(r["page"], body) for r in own if r["status"] == 200 and (body := whole(r["body"])) is not None]
        declared = [b[0].get("pages") for _, b in good if key[1] == "worldbank" and isinstance(b, list) and b and isinstance(b[0], dict)]
        pages = max([1, *(int(p) for p in declared if p is not None)])
        missing = tuple(sorted(set(range(1, pages + 1)) - {p for p, _ in good}))
        status = "complete" if not missing else "failed" if len(missing) == pages else "partial"
        out.add((*key, len(own), pages, missing, status))
    return out


def rows_of(df):
    return {(*tuple(r)[:6], tuple(r.missing_pages), r.status) for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_of_stored_responses(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = fetch_status.stream_fetch_status(spark, base)
    assert got.columns == [*fetch_status.SERIES, "responses", "pages_expected", "missing_pages", "status"]
    assert rows_of(got) == counted(pq.read_table(f"{base}/api_payloads.parquet").to_pylist())


def test_any_arrival_order_and_restarts(spark, data_root):
    stored = f"{data_root}/sf0.001/api_payloads.parquet"
    arrivals, root = _split_payloads(stored, 3, reverse=True), fresh_dir(spark, "test-fetch-status")
    want = counted(pq.read_table(stored).to_pylist())
    for _ in range(2):  # the second call finds nothing new
        got = fetch_status.follow_fetch_runs(spark, arrivals, root, max_files_per_trigger=1)
        assert rows_of(got) == want and got.count() == len(want)


def test_only_whole_json_answers(spark):
    bodies = ["[1] x", "[1]", "{}", '"text"', "12", "[1", "", None, "[1],[2]", "<html>", '{"a": NaN}', " [ ] "]
    df = payloads_df(spark, [("who", "gho", str(i), 0, 1, b) for i, b in enumerate(bodies)])
    assert {int(r.indicator) for r in fetch_status.answers(df).where("good").collect()} == {1, 2, 10, 11}

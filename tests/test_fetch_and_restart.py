"""Live fetching through a made-up opener, large control lists, and restarts of the stream."""

from __future__ import annotations

import io
import urllib.error

import pytest

from panelyard.catalogs import wide_measures
from panelyard.operators.normalize import normalize_worldbank
from panelyard.sources import fetch, sdmx
from panelyard.sources.tables import read_table
from panelyard.session import fresh_dir
from panelyard.streaming import payload_ingest


def made_up_opener():
    """Stands in for ``urlopen``: answers by URL, without a network."""
    class Reply(io.BytesIO):
        status = 200

    def answer(request, timeout=None):
        if "gone" in request.full_url:
            raise urllib.error.HTTPError(request.full_url, 404, "no", {}, io.BytesIO(b"missing"))
        if "slow" in request.full_url:
            raise TimeoutError(f"after {timeout}")
        return Reply("é".encode())

    return answer


def test_live_transport(spark):
    urls = [(f"http://host.invalid/{p}", 5.0) for p in ("ok", "gone", "slow")]
    got = fetch.http_transport(opener=made_up_opener())(spark.createDataFrame(urls, "request_url string, timeout_s double")).collect()
    assert {r.request_url.rsplit("/")[-1]: (r.status, r.body, r.error) for r in got} == {
        "ok": (200, "é", None), "gone": (404, "missing", "HTTP 404"), "slow": (None, None, "TimeoutError: after 5.0")}


def test_requests_without_a_first_year_have_a_whole_range(spark, data_root):
    base = f"{data_root}/sf0.001"
    catalog = read_table(spark, base, "indicator_catalog").selectExpr("* except (first_year)", "cast(null as int) as first_year")
    first, _ = fetch.first_requests(catalog, read_table(spark, base, "country_list"))
    urls = [r.request_url for r in first.where("source = 'worldbank'").collect()]
    assert urls and all("date=1960:2024" in u for u in urls)


def test_every_listed_measure_is_kept(spark):
    rows = [(i, f"m{i}") for i in range(1, 1502)]
    assert wide_measures(spark.createDataFrame(rows, "wide_position int, indicator string")) == [m for _, m in rows]


def test_missing_world_bank_table_gives_no_observations(spark):
    assert normalize_worldbank(None).count() == 0


def test_health_account_keys_need_every_index(spark):
    # A made-up cube: its keys have a wrong middle index, zero-padded indexes, a text value and a null.
    body = """{"data": {"dataSets": [{"observations": {"0:7:0": [1], "0:0:00000000000": [2], "0:0:1": ["x"], "0:x:1": [4], "0:0:-1": [5]}}],
      "structures": [{"dimensions": {"observation": [{"id": "REF_AREA", "values": [{"id": "AAA"}]},
        {"id": "UNIT", "values": [{"id": "U"}]}, {"id": "TIME_PERIOD", "values": [{"id": "2001"}, {"id": "2002"}]}]}}]}}"""
    payloads = spark.createDataFrame([(1, 1, "sdmx", "sha", "i", 0, 200, body, None)], (
        "payload_id long, run_id long, source string, dataset string, indicator string, candidate_rank int, status int, "
        "body string, fetched_at timestamp"))
    countries = spark.createDataFrame([("AAA", "Aland")], "iso3 string, country_name string")
    got = sdmx.decode_health_accounts(payloads, countries).select("year", "value").collect()
    assert sorted(tuple(r) for r in got) == [(2001, 2.0), (2002, None)]


@pytest.mark.parametrize("broken", ["request_sums_batch", "request_sums", "staging_who", "staging_sdmx"])
def test_a_replayed_batch_completes_what_a_crash_left(spark, data_root, broken):
    base = f"{data_root}/sf0.001"
    batch, countries, stored = (read_table(spark, base, t) for t in ("api_payloads", "country_list", "staged_obs"))

    def job():
        return payload_ingest.PayloadIngest(spark, fresh_dir(spark, "test-restart"), countries, stored)

    clean, crashed = job(), job()
    clean.process(batch, 0)
    writers = {w: getattr(crashed.store, w) for w in ("write", "write_parts")}

    def failing(write):
        def fail(name, *args, **kwargs):
            if name == broken:
                raise RuntimeError("made-up crash")
            return write(name, *args, **kwargs)
        return fail

    for w, write in writers.items():
        setattr(crashed.store, w, failing(write))
    with pytest.raises(RuntimeError):
        crashed.process(batch, 0)
    for w, write in writers.items():
        setattr(crashed.store, w, write)
    crashed.process(batch, 0)

    def rows(j):
        return sorted(map(str, j.staging().drop("load_ts").collect()))

    assert rows(crashed) == rows(clean)

"""Fetching catalog indicators from the three services into a payload table.

Requests are a table built from the indicator catalog; a *transport* turns a
request table into a response table. Two transports are provided:

* ``http_transport``: live GETs from executors through ``mapInPandas``, one
  batch of URLs per task, the task count capped to bound the request rate;
  timeouts follow the service (WHO 60 s, SDMX 30 s, World Bank none);
* ``recorded_transport``: responses looked up by URL in a stored payload
  table (the latest recording of each URL) -- offline replays and backfills.

Every round of responses is written to the snapshot store before anything
reads it, so a recomputed task never fetches twice. Rounds:

1. every WHO indicator, World Bank page 1, SDMX rank-0 candidates and the
   body-weight and tax-rate cubes;
2. one round per further World Bank page, only for series whose page before it
   had records and declared more pages;
3. one round per further SDMX fallback rank, only for health-account
   indicators that no earlier candidate resolved.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyard.operators.joins import bounded_broadcast
from panelyard.plans.store import SnapshotStore
from panelyard.schemas import API_PAYLOADS
from panelyard.sources.payloads import parsed_responses, with_documents
from panelyard.sources.sdmx import health_account_rows, response_summary

Transport = Callable[[DataFrame], DataFrame]

RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_url", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])
TIMEOUTS = {"who": 60.0, "sdmx": 30.0, "worldbank": None}


@dataclass(frozen=True)
class Endpoints:
    """URL templates of the services; placeholders are filled per request.

    Each request needs an address of its own. ``{indicator}`` can tell apart
    series that a service would answer alike.
    """

    who: str = "https://ghoapi.azureedge.net/api/{code}"
    worldbank: str = ("https://api.worldbank.org/v2/country/{countries}/indicator/{code}"
                      "?format=json&date={first_year}:{last_year}&per_page={per_page}&page={page}")
    sha: str = ("https://sdmx.oecd.org/public/rest/data/OECD.ELS.HD,DSD_SHA@DF_SHA,/"
                ".A.EXP_HEALTH.{unit}._T..{category}.._T...?startPeriod={first_year}"
                "&dimensionAtObservation=AllDimensions&format=jsondata")
    body_weight: str = ("https://sdmx.oecd.org/public/rest/data/OECD.ELS.HD,DSD_HEALTH_LVNG@DF_HEALTH_LVNG_BW,/"
                        ".A..._T..{labels}?startPeriod={first_year}&dimensionAtObservation=AllDimensions&format=jsondata")
    ptr: str = ("https://sdmx.oecd.org/public/rest/data/OECD.ELS.JAI,DSD_TAXBEN_PTR@DF_PTRUB,1.0/"
                "...AW67.C_C2..{labels}..M2.YES.NO.NO...A?dimensionAtObservation=AllDimensions&format=jsondata")
    last_year: int = 2024
    per_page: int = 1000
    all_countries: bool = False


#: Requests without a first year start here.
FIRST_YEAR = 1960


def _fill(template: str, values: dict) -> F.Column:
    out = F.lit(template)
    for k, v in values.items():
        out = F.replace(out, F.lit("{" + k + "}"), F.coalesce(v, F.lit("")) if isinstance(v, F.Column) else F.lit(str(v)))
    return out


def _timeout(source: str) -> F.Column:
    t = TIMEOUTS.get(source)
    return F.lit(t).cast("double")


def first_requests(catalog: DataFrame, countries: DataFrame, ep: Endpoints = Endpoints()) -> tuple[DataFrame, DataFrame]:
    """Round-1 requests (WHO, World Bank page 1, SDMX rank 0, body weight, tax rate) and all SDMX candidates.

    The World Bank country parameter joins the listed codes (a bounded
    catalog) unless ``all_countries`` asks the service for every country.
    """
    codes = "all" if ep.all_countries else ";".join(
        r["iso3"] for r in countries.select("iso3").orderBy("iso3").collect())
    first_year = F.coalesce(F.col("first_year").cast("string"), F.lit(str(FIRST_YEAR)))
    who = catalog.where(F.col("source") == "who").select(
        "source", "dataset", "indicator", F.lit(0).alias("candidate_rank"), F.lit(1).alias("page"),
        _fill(ep.who, {"code": F.col("source_code"), "indicator": F.col("indicator")}).alias("request_url"), _timeout("who").alias("timeout_s"))
    wb = catalog.where(F.col("source") == "worldbank").select(
        "source", "dataset", "indicator", F.lit(0).alias("candidate_rank"), F.lit(1).alias("page"),
        _fill(ep.worldbank, {"countries": codes, "code": F.col("source_code"), "first_year": first_year,
                             "last_year": ep.last_year, "per_page": ep.per_page, "page": 1,
                             "indicator": F.col("indicator")}).alias("request_url"),
        _timeout("worldbank").alias("timeout_s"))
    categories = F.when(F.size("categories") > 0, F.col("categories")).otherwise(F.array(F.lit("_T")))
    sha = catalog.where(F.col("dataset") == "sha").select(
        "source", "dataset", "indicator", F.posexplode(categories).alias("candidate_rank", "category"),
        "unit", "first_year")
    sha = sha.select(
        "source", "dataset", "indicator", F.col("candidate_rank").cast("int"), F.lit(1).alias("page"),
        _fill(ep.sha, {"unit": F.col("unit"), "category": F.col("category"), "indicator": F.col("indicator"),
                       "first_year": F.coalesce(F.col("first_year").cast("string"), F.lit(str(FIRST_YEAR)))}).alias("request_url"),
        _timeout("sdmx").alias("timeout_s"))
    labelled = catalog.where(F.col("dataset").isin("body_weight", "ptr")).select(
        "source", "dataset", F.lit(None).cast("string").alias("indicator"), F.lit(0).alias("candidate_rank"),
        F.lit(1).alias("page"),
        F.when(F.col("dataset") == "body_weight",
               _fill(ep.body_weight, {"labels": F.array_join("categories", "+"), "first_year": first_year}))
        .otherwise(_fill(ep.ptr, {"labels": F.array_join("categories", "+")})).alias("request_url"),
        _timeout("sdmx").alias("timeout_s"))
    return (who.unionByName(wb).unionByName(sha.where(F.col("candidate_rank") == 0))
            .unionByName(labelled)), sha


def http_transport(max_parallel: int = 8, user_agent: str = "panelyard", opener: Callable = urllib.request.urlopen) -> Transport:
    """Live GETs from executors, ``max_parallel`` tasks at a time; ``opener`` is called like ``urlopen``."""

    def fetch(batches):
        from datetime import datetime, timezone

        import pandas as pd

        for pdf in batches:
            rows = []
            for url, timeout in zip(pdf["request_url"], pdf["timeout_s"]):
                status, body, error = None, None, None
                req = urllib.request.Request(url, headers={"User-Agent": user_agent})
                try:
                    kwargs = {} if timeout is None or pd.isna(timeout) else {"timeout": float(timeout)}
                    with opener(req, **kwargs) as r:
                        status, body = int(r.status), r.read().decode("utf-8", errors="replace")
                except urllib.error.HTTPError as e:
                    status, body, error = int(e.code), e.read().decode("utf-8", errors="replace"), f"HTTP {e.code}"
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
                rows.append((url, status, body, error, datetime.now(timezone.utc).replace(tzinfo=None)))
            yield pd.DataFrame(rows, columns=[f.name for f in RESPONSE_SCHEMA.fields])

    def run(requests: DataFrame) -> DataFrame:
        urls = requests.select("request_url", "timeout_s").distinct()
        return urls.repartition(max_parallel).mapInPandas(fetch, RESPONSE_SCHEMA)

    return run


def recorded_transport(recorded: DataFrame) -> Transport:
    """Responses replayed from a stored payload table, the latest recording per URL."""
    latest = recorded.groupBy("request_url").agg(
        F.max_by(F.struct("status", "body", "error", "fetched_at"), "fetched_at").alias("r")
    ).select("request_url", "r.status", "r.body", "r.error", "r.fetched_at")

    def run(requests: DataFrame) -> DataFrame:
        urls = requests.select("request_url").distinct()
        j = urls.join(latest.hint("merge"), "request_url", "left")  # bodies are never broadcast
        return j.select("request_url", "status", "body",
                        F.when(F.col("fetched_at").isNull(), F.lit("no recorded response")).otherwise(F.col("error")).alias("error"),
                        "fetched_at")

    return run


def _responses(requests: DataFrame, transport: Transport, run_id: int) -> DataFrame:
    resp = transport(requests)
    # A transport answers every URL; the requests (one per catalog entry and page) are the side to broadcast.
    j = resp.join(bounded_broadcast(requests), "request_url")
    pid = F.xxhash64(F.lit(run_id), F.col("request_url"), F.col("candidate_rank"), F.col("page"))
    return j.select(pid.alias("payload_id"), F.lit(run_id).cast("long").alias("run_id"), "source", "dataset",
                    "indicator", F.col("candidate_rank").cast("int"), F.col("page").cast("int"),
                    F.col("status").cast("int"), "body", "error", "request_url", "fetched_at")


def declared_pages(doc: F.Column) -> F.Column:
    """The page count that a World Bank response declares in its first element; null when there is none."""
    return F.try_variant_get(doc, "$[0].pages", "int")


def _next_pages(pages: DataFrame) -> DataFrame:
    """Requests for the page after each World Bank page that has records and declares more pages."""
    answers = with_documents(pages.where((F.col("source") == "worldbank") & (F.col("status") == 200)))
    records = F.try_variant_get("doc", "$[1]", "array<variant>")
    more = answers.where((F.size(records) > 0) & (declared_pages(F.col("doc")) > F.col("page")))
    page = F.col("page") + 1
    url = F.regexp_replace(F.col("request_url"), r"([?&]page=)[0-9]+(&|$)", F.concat(F.lit("$1"), page.cast("string"), F.lit("$2")))
    return more.select("source", "dataset", "indicator", "candidate_rank", page.alias("page"), url.alias("request_url"),
                       _timeout("worldbank").alias("timeout_s"))


def fetch_catalog(spark: SparkSession, catalog: DataFrame, countries: DataFrame, transport: Transport,
                  store: SnapshotStore, run_id: int, ep: Endpoints = Endpoints()) -> DataFrame:
    """All rounds of requests for the catalog; returns the stored payload table of this run."""
    first, sha_candidates = first_requests(catalog, countries, ep)
    written = [store.write("payloads_round_1", _responses(first, transport, run_id), tag=str(run_id))]
    accounts = [parsed_responses(written[0].where("dataset = 'sha'"))]
    latest = written[0]
    while len((more := _next_pages(latest)).limit(1).collect()):
        latest = store.write("payloads_page", _responses(more, transport, run_id), tag=str(run_id))
        written.append(latest)
    ranks = [r["candidate_rank"] for r in sha_candidates.select("candidate_rank").distinct()
             .where(F.col("candidate_rank") > 0).orderBy("candidate_rank").collect()]
    for rank in ranks:
        pool = reduce(lambda a, b: a.unionByName(b), accounts)
        summary = response_summary(health_account_rows(pool, countries))
        resolved = summary.where(F.col("usable") & (F.col("rows") > 0)).select("indicator").distinct()
        todo = sha_candidates.where(F.col("candidate_rank") == rank).join(
            bounded_broadcast(resolved), "indicator", "left_anti")
        if not len(todo.limit(1).collect()):
            continue
        reqs = todo.select("source", "dataset", "indicator", "candidate_rank", "page", "request_url", "timeout_s")
        written.append(store.write(f"payloads_rank_{rank}", _responses(reqs, transport, run_id), tag=str(run_id)))
        accounts.append(parsed_responses(written[-1]))
    out = reduce(lambda a, b: a.unionByName(b), written)
    return out.select(*[f.name for f in API_PAYLOADS.fields])

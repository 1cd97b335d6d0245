"""World Bank paged responses -> observation rows.

A request is ``(run_id, indicator)`` with pages numbered from 1; a body is
``[meta, records]``. Pages are read in order up to the first page that is
absent, failed (status not 200 or not a JSON array) or without records
(element 1 missing, null or empty); later pages and elements are ignored. When that stop
page is a failed one the whole request gives nothing -- a failure on any read
page loses the indicator of that run and nothing else.

The stop page of each request is found on a page-level table (one row per
stored page, no bodies), which is then broadcast to cut the record rows, so
bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelyard.functions.numbers import lenient_number, lenient_year
from panelyard.operators.joins import allow_list, bounded_broadcast
from panelyard.sources.payloads import with_documents

REQUEST = ("run_id", "indicator")

PAGE_OK, PAGE_CUT, PAGE_FAILED = 0, 1, 2


def _parsed_pages(payloads: DataFrame) -> DataFrame:
    p = with_documents(payloads.where(F.col("source") == F.lit("worldbank")))
    elements = F.try_variant_get("doc", "$", "array<variant>")
    records = F.try_variant_get("doc", "$[1]", "array<variant>")
    state = (
        F.when(F.col("status").isNull() | (F.col("status") != F.lit(200)) | elements.isNull(), F.lit(PAGE_FAILED))
        .when(records.isNull() | (F.size(records) == 0), F.lit(PAGE_CUT))
        .otherwise(F.lit(PAGE_OK))
    )
    return p.select("payload_id", "run_id", "indicator", "page", "fetched_at", state.alias("state"),
                    F.when(state == F.lit(PAGE_OK), records).alias("_records"))


def request_stops(pages: DataFrame) -> DataFrame:
    """Per request: ``stop_page`` (first page not read) and ``lost`` (stop page failed)."""
    per_page = pages.groupBy(*REQUEST, "page").agg(F.max("state").alias("state"))
    w = Window.partitionBy(*REQUEST).orderBy("page")
    ranked = per_page.where(F.col("page") >= 1).withColumn("_n", F.row_number().over(w))
    agg = ranked.groupBy(*REQUEST).agg(
        F.min(F.when(F.col("state") != F.lit(PAGE_OK), F.col("page"))).alias("_bad"),
        F.min(F.when(F.col("page") != F.col("_n"), F.col("_n"))).alias("_gap"),
        F.max("page").alias("_last"),
        F.min_by(F.col("state"), F.when(F.col("state") != F.lit(PAGE_OK), F.col("page"))).alias("_bad_state"),
    )
    stop = F.least(F.coalesce("_bad", F.lit(2 ** 31 - 1)), F.coalesce("_gap", F.lit(2 ** 31 - 1)), F.col("_last") + 1)
    lost = F.col("_bad").isNotNull() & (F.col("_bad") == stop) & (F.col("_bad_state") == F.lit(PAGE_FAILED))
    return agg.select(*REQUEST, stop.alias("stop_page"), lost.alias("lost"))


def decode_worldbank(payloads: DataFrame, countries: DataFrame) -> DataFrame:
    """``run_id, indicator, country, year, value, page`` (+ ``fetched_at``) for read pages.

    Codes are kept if listed exactly (empty codes drop); null values drop,
    null years are kept.
    """
    pages = _parsed_pages(payloads)
    # One row per request: checkpointed so the size check and the join read it without re-parsing.
    stops = request_stops(pages.select(*REQUEST, "page", "state")).checkpoint()
    keep = bounded_broadcast(stops.where(~F.col("lost")).select(*REQUEST, "stop_page"))
    read = pages.join(keep, on=list(REQUEST), how="inner").where(
        (F.col("page") >= 1) & (F.col("page") < F.col("stop_page")))
    # ``_records`` is null unless the page is OK; exploding it drops the other pages without a
    # filter on parsed columns that the optimizer could push below the parse.
    recs = read.select(*REQUEST, "page", "fetched_at", F.explode("_records").alias("_r")).select(
        *REQUEST, "page", "fetched_at",
        F.try_variant_get("_r", "$.countryiso3code", "string").alias("code"),
        lenient_year(F.try_variant_get("_r", "$.date", "string")).alias("year"),
        lenient_number(F.try_variant_get("_r", "$.value", "string")).alias("value"),
    ).where(F.col("value").isNotNull())
    kept = allow_list(recs, "code", countries, name_col="country")
    return kept.select("run_id", "indicator", "country", "year", "value", "page", "fetched_at")

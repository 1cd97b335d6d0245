"""WHO GHO OData responses -> observation rows.

A body is ``{"value": [record, ...]}``. Columns are chosen per response by
the presence of a key in any record: country ``SpatialDim`` else
``SpatialDimKey``, year ``TimeDim`` else ``TimeDimKey``, value
``NumericValue`` else ``Value`` -- so if ``NumericValue`` appears anywhere,
``Value`` is never read. Records are kept for listed countries (exact code),
with a whole-number year and a numeric value. Strata are not kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelyard.functions.numbers import lenient_number, lenient_year
from panelyard.operators.joins import allow_list
from panelyard.sources.payloads import ok_responses, with_documents

WHO_RECORDS = "array<map<string, string>>"


def _present(records: Column, first: str, second: str) -> Column:
    has = lambda k: F.exists(records, lambda r: F.map_contains_key(r, F.lit(k)))
    return F.when(has(first), F.lit(first)).when(has(second), F.lit(second))


def who_records(payloads: DataFrame, carry: tuple[str, ...] = ("payload_id", "run_id", "indicator")) -> DataFrame:
    """One row per record of each 200 response: code, year and value text."""
    p = with_documents(ok_responses(payloads)).select(*carry, F.try_variant_get("doc", "$.value", WHO_RECORDS).alias("_recs"))
    p = p.select(
        *carry, "_recs",
        _present(F.col("_recs"), "SpatialDim", "SpatialDimKey").alias("_ck"),
        _present(F.col("_recs"), "TimeDim", "TimeDimKey").alias("_yk"),
        _present(F.col("_recs"), "NumericValue", "Value").alias("_vk"),
    )
    # A response without a country, year or value key gives no rows. The test sits inside the
    # explode, so it is evaluated after the parse and is never pushed below it.
    usable = F.col("_ck").isNotNull() & F.col("_yk").isNotNull() & F.col("_vk").isNotNull()
    r = p.select(*carry, "_ck", "_yk", "_vk", F.explode(F.when(usable, F.col("_recs"))).alias("_r"))
    return r.select(
        *carry,
        F.try_element_at(F.col("_r"), F.col("_ck")).alias("code"),
        F.try_element_at(F.col("_r"), F.col("_yk")).alias("year_text"),
        F.try_element_at(F.col("_r"), F.col("_vk")).alias("value_text"),
    )


def decode_who(payloads: DataFrame, countries: DataFrame,
               carry: tuple[str, ...] = ("payload_id", "run_id", "indicator")) -> DataFrame:
    """``carry`` columns plus ``country`` (listed name), ``year``, ``value``."""
    recs = who_records(payloads, carry).select(
        *carry, "code", lenient_year(F.col("year_text")).alias("year"),
        lenient_number(F.col("value_text")).alias("value"),
    ).where(F.col("year").isNotNull() & F.col("value").isNotNull())
    kept = allow_list(recs, "code", countries, name_col="country")
    return kept.select(*carry, "country", "year", "value")

"""Schemas of the stored tables and of the canonical frames."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


OBSERVATION = _struct(("country", S), ("year", I), ("indicator", S), ("value", D))
STAGING = _struct(("country", S), ("year", I), ("indicator", S), ("value", D), ("load_ts", TS))
STAGED_OBS = _struct(("country", S), ("year", I), ("indicator", S), ("value", D), ("load_ts", TS), ("source", S))
LONG_MART = _struct(("country", S), ("year", I), ("indicator", S), ("value", D), ("source", S), ("load_ts", TS))
DIMENSION = _struct(("iso3", S), ("country_name", S))

COUNTRY_LIST = _struct(("iso3", S), ("country_name", S), ("iso2", S))
INDICATOR_CATALOG = _struct(
    ("catalog_id", L), ("source", S), ("dataset", S), ("source_code", S), ("indicator", S), ("unit", S),
    ("categories", T.ArrayType(S)), ("first_year", I), ("wide_position", I),
)
API_PAYLOADS = _struct(
    ("payload_id", L), ("run_id", L), ("source", S), ("dataset", S), ("indicator", S),
    ("candidate_rank", I), ("page", I), ("status", I), ("body", S), ("error", S),
    ("request_url", S), ("fetched_at", TS),
)
GHO_FACTS = _struct(
    ("fact_id", L), ("IndicatorCode", S), ("SpatialDimType", S), ("SpatialDim", S), ("TimeDimType", S),
    ("TimeDim", S), ("Dim1Type", S), ("Dim1", S), ("Dim2Type", S), ("Dim2", S), ("Value", S),
    ("NumericValue", D), ("Low", D), ("High", D), ("Comments", S), ("Date", TS), ("run_id", L),
    ("loaded_at", TS),
)
WDI_RECORDS = _struct(
    ("indicator_id", S), ("indicator_value", S), ("country_id", S), ("country_value", S),
    ("countryiso3code", S), ("date", S), ("value", D), ("unit", S), ("obs_status", S), ("decimal", I),
    ("page", I), ("run_id", L), ("fetched_at", TS),
)
SDMX_ROWS = _struct(
    ("DATAFLOW", S), ("LOCATION", S), ("TIME_PERIOD", S), ("INDICATOR", S), ("OBS_VALUE", S),
    ("UNIT_MEASURE", S), ("CATEGORY", S), ("candidate_rank", I), ("run_id", L), ("fetched_at", TS),
)
STEP_EVENTS = _struct(
    ("event_id", L), ("step_id", L), ("run_id", L), ("step", S), ("kind", S), ("event_ts", TS),
    ("status", S), ("rows_in", L), ("rows_out", L), ("error_msg", S), ("arrived_at", TS),
)
RUN_LOG = _struct(
    ("step_id", L), ("run_id", L), ("step", S), ("start_ts", TS), ("end_ts", TS), ("status", S),
    ("rows_in", L), ("rows_out", L), ("error_msg", S),
)

# Stored tables of a warehouse folder and their schemas.
TABLES = {
    "country_list": COUNTRY_LIST,
    "indicator_catalog": INDICATOR_CATALOG,
    "api_payloads": API_PAYLOADS,
    "gho_facts": GHO_FACTS,
    "wdi_records": WDI_RECORDS,
    "sdmx_rows": SDMX_ROWS,
    "staged_obs": STAGED_OBS,
    "mart_rows": LONG_MART,
    "step_events": STEP_EVENTS,
}


def wide_schema(measures: list[str] | tuple[str, ...]) -> T.StructType:
    """Wide mart: ``iso3, country_name, year`` then one double per measure."""
    return _struct(("iso3", S), ("country_name", S), ("year", I), *[(m, D) for m in measures])

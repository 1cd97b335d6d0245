"""Small payload tables built in memory for the tests.

All bodies, codes and values here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

from panelyard.catalogs import STOCK_COUNTRIES
from panelyard.schemas import API_PAYLOADS, COUNTRY_LIST

T0 = datetime(2025, 1, 1, 12, 0, 0)

# (source, dataset, indicator, candidate_rank, page, body) -- invented responses.
GOLDEN = [
    ("who", "gho", "obesity_adults", 0, 1, {"value": [
        {"SpatialDim": "ESP", "TimeDim": 2020, "Dim1": "M", "NumericValue": 24.0},
        {"SpatialDim": "ESP", "TimeDim": 2020, "Dim1": "F", "NumericValue": 20.0},
        {"SpatialDim": "ESP", "TimeDim": 2020, "Dim1": "ALL", "NumericValue": 22.75},
        {"SpatialDim": "TUR", "TimeDim": 2020, "NumericValue": 32.0},
        {"SpatialDim": "ESP", "TimeDim": 1989, "NumericValue": 10.0},
        {"SpatialDim": "FRA", "TimeDim": 2020, "NumericValue": None, "Value": "17"},
        {"SpatialDim": "USA", "TimeDim": 2020, "NumericValue": 40.0}]}),
    ("who", "gho", "overweight_adults", 0, 1, {"value": [
        {"SpatialDimKey": "ESP", "TimeDimKey": "2020", "Value": "55.5"},
        {"SpatialDimKey": "FRA", "TimeDimKey": "2020", "Value": "45.1 [40-50]"}]}),
    ("worldbank", "wdi", "health_expenditure_pct_gdp", 0, 1, [{"pages": 2}, [
        {"countryiso3code": "ESP", "date": "2020", "value": 10.0},
        {"countryiso3code": "ESP", "date": "2010", "value": 9.0}]]),
    ("worldbank", "wdi", "health_expenditure_pct_gdp", 0, 2, [{"pages": 2}, [
        {"countryiso3code": "FRA", "date": "2020", "value": None},
        {"countryiso3code": "", "date": "2020", "value": 1.0},
        {"countryiso3code": "FRA", "date": "n/a", "value": 12.0}]]),
    ("worldbank", "wdi", "gini_index", 0, 1, [{"pages": 1}, [{"countryiso3code": "DEU", "date": "2020", "value": 31.5}]]),
    ("worldbank", "wdi", "gdp_usd", 0, 1, [{"message": "unknown indicator"}]),
    ("sdmx", "sha", "health_expenditure_pct_gdp", 0, 1, {"data": {"dataSets": [{"observations": {
        "0:0:0": [9.25], "0:0:1": [10.75, 0], "1:0:1": [18.0], "0:0:7": [1.0], "5:0:0": [2.0]}}],
        "structures": [{"dimensions": {"observation": [
            {"id": "REF_AREA", "values": [{"id": "ESP"}, {"id": "USA"}]},
            {"id": "FREQ", "values": [{"id": "A"}]},
            {"id": "TIME_PERIOD", "values": [{"id": "2019"}, {"id": "2020"}]}]}}]}}),
    ("sdmx", "sha", "pharma_expenditure_pct_total", 0, 1, {"data": {"dataSets": [{"observations": {
        "0:0": [None], "1:0": [11.0]}}], "structures": [{"dimensions": {"observation": [
            {"id": "REF_AREA", "values": [{"id": "ESP"}, {"id": "USA"}]},
            {"id": "TIME_PERIOD", "values": [{"id": "2020"}]}]}}]}}),
    ("sdmx", "sha", "pharma_expenditure_pct_total", 1, 1, {"data": {"dataSets": [{"observations": {
        "0:0": [15.0]}}], "structures": [{"dimensions": {"observation": [
            {"id": "REF_AREA", "values": [{"id": "ESP"}]},
            {"id": "TIME_PERIOD", "values": [{"id": "2020"}]}]}}]}}),
    ("sdmx", "sha", "pharma_expenditure_pct_total", 2, 1, {"data": {"dataSets": [{"observations": {
        "0:0": [99.0], "1:0": [98.0]}}], "structures": [{"dimensions": {"observation": [
            {"id": "REF_AREA", "values": [{"id": "ESP"}, {"id": "FRA"}]},
            {"id": "TIME_PERIOD", "values": [{"id": "2020"}]}]}}]}}),
    ("sdmx", "body_weight", None, 0, 1, {"data": {"dataSets": [{"observations": {
        "0:0:0": [60.0], "0:1:0": [50.0], "0:2:0": [55.0], "0:9:0": [1.0], "x:0:0": [2.0]}}],
        "structures": [{"dimensions": {"observation": [
            {"id": "TIME_PERIOD", "values": [{"id": "2020"}]},
            {"id": "METHOD", "values": [{"id": "MSRD"}, {"id": "SR"}, {"id": "EST"}]},
            {"id": "REF_AREA", "values": [{"id": "ESP"}]}]}}]}}),
    ("sdmx", "ptr", None, 0, 1, {"data": {"dataSets": [{"observations": {
        "0:0:0:0": [70.0], "0:0:1:0": [65.0], "0:0:2:0": [60.0], "0:0:9:0": [50.0]}}],
        "structures": [{"dimensions": {"observation": [
            {"id": "REF_AREA", "values": [{"id": "FRA"}]},
            {"id": "INCOME_A", "values": [{"id": "AW67"}]},
            {"id": "INCOME_B", "values": [{"id": "AW67"}, {"id": "_Z"}, {"id": "AW100"}]},
            {"id": "TIME_PERIOD", "values": [{"id": "2020"}]}]}}]}}),
]


def payload_rows(specs, run_id: int = 1, status: int = 200, start_id: int = 1, fetched_at=T0):
    """Rows of the payload schema: one per (source, dataset, indicator, rank, page, body) spec."""
    rows = []
    for i, spec in enumerate(specs):
        source, dataset, indicator, rank, page, body = spec[:6]
        st = spec[6] if len(spec) > 6 else status
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append((start_id + i, run_id, source, dataset, indicator, rank, page, st, text, None,
                     f"https://example.test/{source}/{indicator}/{rank}/{page}", fetched_at))
    return rows


def payloads_df(spark, specs, **kw):
    return spark.createDataFrame(payload_rows(specs, **kw), API_PAYLOADS)


def stock_countries(spark):
    return spark.createDataFrame([(iso3, name, None) for iso3, name in STOCK_COUNTRIES], COUNTRY_LIST)

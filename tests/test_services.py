"""From services to marts in one call, with a made-up stand-in for the network."""

from __future__ import annotations

import io
import json
import urllib.error

from panelyard.catalogs import STOCK_WIDE_MEASURES, series_catalog
from panelyard.plans import services
from panelyard.session import fresh_dir
from panelyard.sources.fetch import http_transport


def made_up_services():
    """Answers each service's address format with one invented value for Spain in 2020."""
    def answer(request, timeout=None):
        url = request.full_url
        if "ghoapi" in url:
            body = {"value": [{"SpatialDim": "ESP", "TimeDim": 2020, "NumericValue": 1}]}
        elif "worldbank" in url:
            page = int(url.rsplit("page=", 1)[1])
            body = [{"pages": 3}, [{"countryiso3code": "ESP", "date": str(2020 + page - 1), "value": page}]]
        elif "HC51" in url or "PTR" in url:
            raise urllib.error.HTTPError(url, 404, "no", {}, io.BytesIO(b"<html>"))
        else:
            dims = [{"id": "REF_AREA", "values": [{"id": "ESP"}]}, {"id": "TIME_PERIOD", "values": [{"id": "2020"}]}]
            body = {"data": {"dataSets": [{"observations": {"0:0": [7]}}], "structures": [{"dimensions": {"observation": dims}}]}}
        reply = io.BytesIO(json.dumps(body).encode())
        reply.status = 200
        return reply

    return answer


def test_one_call_from_services_to_marts(spark):
    root = fresh_dir(spark, "test-services")
    transport = http_transport(opener=made_up_services())
    wide = {r.year: r for r in services.services_to_marts(spark, root, transport=transport).collect()}
    assert wide[2020].asDict() == {
        "iso3": "ESP", "country_name": "SPAIN", "year": 2020, "population": 1.0, "life_expectancy_total": 1.0,
        "diabetes_prevalence_20_79": 1.0, "gdp_per_capita_usd": 1.0, "health_expenditure_pct_gdp": 7.0,
        "health_expenditure_per_capita_usd": 1.0, "pharma_expenditure_pct_total": 7.0, "pharma_expenditure_per_capita_usd_ppp": 7.0,
        "hospital_expenditure_pct_total": 7.0, "prevention_expenditure_pct_total": 7.0, "obesity_adults": 1.0, "overweight_adults": 1.0}
    assert set(wide) == {2020, 2021, 2022} and wide[2022].population == 3.0


def test_every_measure_has_a_series(spark):
    rows = series_catalog(spark).collect()
    assert {r.indicator for r in rows if r.wide_position} == set(STOCK_WIDE_MEASURES)
    assert len({(r.source, r.dataset, r.source_code, tuple(r.categories or ())) for r in rows}) == len(rows)

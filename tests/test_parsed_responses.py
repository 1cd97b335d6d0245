"""Stored responses are parsed once, and odd but complete JSON is read as the services mean it."""

from __future__ import annotations

import pytest
from payload_fixtures import payloads_df, stock_countries

from panelyard.operators.normalize import normalize_sdmx, normalize_who, normalize_worldbank
from panelyard.sources import payloads, sdmx, who, worldbank

ESP = {"countryiso3code": "ESP", "date": "2020", "value": 1.5}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoders_read_the_stored_parse(spark):
    made_up = payloads.parsed_responses(payloads_df(spark, [("worldbank", "wdi", "i", 0, 1, [{}, [ESP]])]))
    countries = stock_countries(spark)
    assert "body" not in made_up.columns
    for df in (who.who_records(made_up), worldbank.decode_worldbank(made_up, countries), sdmx.flatten_cubes(made_up),
               sdmx.observation_rows(made_up, countries), sdmx.label_dimensions(made_up)):
        assert "parse_json" not in plan(df) and "from_json" not in plan(df)


def test_elements_after_the_records_are_ignored(spark):
    # Made-up pages: the second one has no records, so the third is not read.
    pages = [[{}, [ESP], "more", 4], [{}, None, [ESP]], [{}, [ESP]]]
    df = payloads_df(spark, [("worldbank", "wdi", "i", 0, n + 1, body) for n, body in enumerate(pages)])
    got = worldbank.decode_worldbank(df, stock_countries(spark)).select("page", "country", "year", "value").collect()
    assert [tuple(r) for r in got] == [(1, "Spain", 2020, 1.5)]


@pytest.mark.parametrize("body, value", [
    ('{"value": [{"SpatialDim": "ESP", "TimeDim": 2019, "NumericValue": NaN}, {"SpatialDim": "ESP", "TimeDim": 2020, "NumericValue": 2}]}', 2.0),
    ('{"value": [{"SpatialDim": "ESP", "TimeDim": 2020, "NumericValue": 1, "NumericValue": 3}]}', 3.0),
    ('{"value": [{"SpatialDim": "ESP", "TimeDim": 2020, "NumericValue": 4, "Comments": "a, NaN, b"}]}', 4.0)])
def test_unusual_json(spark, body, value):
    df = payloads.parsed_responses(payloads_df(spark, [("who", "gho", "i", 0, 1, body)]))
    assert [r.value for r in who.decode_who(df, stock_countries(spark)).collect()] == [value]


@pytest.mark.parametrize("normalize", [normalize_who, normalize_worldbank, normalize_sdmx])
def test_no_table_gives_no_observations(spark, normalize):
    assert normalize(None).count() == 0

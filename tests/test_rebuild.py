"""Jobs over the landed extracts and the preview of a refresh."""

from __future__ import annotations

from panelyard.plans import rebuild
from panelyard.plans.cleaning import normalize_gho_facts
from panelyard.sources.tables import read_table


def test_changes_of_a_mart(spark):
    columns = "country string, year int, indicator string, value double, source string"
    old = [("A", 2000, "i", 1.0, "who"), ("B", 2000, "i", None, "who"), ("C", 2000, "i", 3.0, "who"), ("D", 2000, "i", 4.0, "who")]
    new = [("A", 2000, "i", 1.0 + 1e-12, "who"), ("B", 2000, "i", 2.0, "sdmx"), ("C", 2000, "i", 3.0, "sdmx"), ("D", 2000, "i", 4.0, "who"),
           ("E", 2000, "i", None, "who")]
    old, new = spark.createDataFrame(old, columns), spark.createDataFrame(new, columns)
    got = {r.country: (r.change, r.old_value, r.new_value) for r in rebuild.mart_changes(old, new).collect()}
    assert got == {"B": ("revised", None, 2.0), "C": ("source_changed", 3.0, 3.0), "E": ("inserted", None, None)}
    assert rebuild.mart_changes(new, new).count() == 0


def test_steps_count_landed_and_loaded_rows(spark, data_root):
    base = f"{data_root}/sf0.001"
    got = {r.step: (r.status, r.rows_in, r.rows_out) for r in rebuild.audited_landed_ingest(spark, base).collect()}
    landed, kept = read_table(spark, base, "gho_facts").count(), normalize_gho_facts(spark, base).where("year >= 1990").count()
    assert len(got) == 9 and got["extract_who"] == ("OK", None, landed)
    assert got["transform_who"] == ("OK", landed, kept) and got["load_who"] == ("OK", kept, kept)


def test_lag_of_every_series(spark, data_root):
    base = f"{data_root}/sf0.001"
    rows = rebuild.source_lag(spark, base).collect()
    stored = read_table(spark, base, "api_payloads").where("indicator is not null").select("source", "run_id", "indicator").distinct()
    assert {tuple(r) for r in stored.collect()} <= {(r.source, r.run_id, r.indicator) for r in rows}
    assert len({(r.source, r.run_id, r.indicator) for r in rows}) == len(rows)
    assert all(r.lag_years == (None if r.latest_year is None else r.fetch_year - r.latest_year) for r in rows)

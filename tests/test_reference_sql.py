"""Each job with reference SQL returns the same rows as that SQL, over every test scale."""

from __future__ import annotations

import pytest

from helpers import duck_rows, same_rows
from panelyard.plans import analysis, cleaning, lookups, marts, provenance, rebuild, reports, staging

CASES = {
    "run_log_latest": (reports.run_log_latest, reports.RUN_LOG_LATEST_SQL),
    "stopped_runs": (reports.stopped_runs, reports.STOPPED_RUNS_SQL),
    "step_durations": (reports.step_durations, reports.STEP_DURATIONS_SQL),
    "table_counts": (reports.table_counts, reports.TABLE_COUNTS_SQL),
    "coverage_profile": (reports.coverage_profile, reports.COVERAGE_PROFILE_SQL),
    "distinct_values": (reports.distinct_values, reports.DISTINCT_VALUES_SQL),
    "unmatched_countries": (lookups.unmatched_countries, lookups.UNMATCHED_COUNTRIES_SQL),
    "country_allow_list": (lookups.country_allow_list, lookups.COUNTRY_ALLOW_LIST_SQL),
    "country_name_lookup": (lookups.country_name_lookup, lookups.COUNTRY_NAME_LOOKUP_SQL),
    "coerce_values": (cleaning.coerce_values, cleaning.COERCE_VALUES_SQL),
    "normalize_gho_facts": (cleaning.normalize_gho_facts, cleaning.NORMALIZE_GHO_FACTS_SQL),
    "normalize_wdi_records": (cleaning.normalize_wdi_records, cleaning.NORMALIZE_WDI_RECORDS_SQL),
    "normalize_sdmx_rows": (cleaning.normalize_sdmx_rows, cleaning.NORMALIZE_SDMX_ROWS_SQL),
    "stack_extracts": (cleaning.stack_extracts, cleaning.STACK_EXTRACTS_SQL),
    "duplicate_mean": (cleaning.duplicate_mean, cleaning.DUPLICATE_MEAN_SQL),
    "year_window": (cleaning.year_window, cleaning.YEAR_WINDOW_SQL),
    "strata_spread": (cleaning.strata_spread, cleaning.STRATA_SPREAD_SQL),
    "tagged_source_union": (staging.tagged_source_union, staging.TAGGED_SOURCE_UNION_SQL),
    "source_priority": (staging.source_priority, staging.SOURCE_PRIORITY_SQL),
    "source_disagreement": (staging.source_disagreement, staging.SOURCE_DISAGREEMENT_SQL),
    "latest_revision": (staging.latest_revision, staging.LATEST_REVISION_SQL),
    "constraint_check": (staging.constraint_check, staging.CONSTRAINT_CHECK_SQL),
    "build_country_dimension": (marts.build_country_dimension, marts.BUILD_COUNTRY_DIMENSION_SQL),
    "build_wide_mart": (marts.build_wide_mart, marts.BUILD_WIDE_MART_SQL),
    "wide_pivot_values": (marts.wide_pivot_values, marts.WIDE_PIVOT_VALUES_SQL),
    "wide_completeness": (marts.wide_completeness, marts.WIDE_COMPLETENESS_SQL),
    "coverage_gaps": (reports.coverage_gaps, reports.COVERAGE_GAPS_SQL),
    "catalog_coverage": (reports.catalog_coverage, reports.CATALOG_COVERAGE_SQL),
    "wide_profile": (reports.wide_profile, reports.WIDE_PROFILE_SQL),
    "source_convergence": (rebuild.source_convergence, rebuild.SOURCE_CONVERGENCE_SQL),
    "mart_rebuild_from_landed": (rebuild.mart_rebuild_from_landed, rebuild.MART_REBUILD_SQL),
    "mart_history": (provenance.mart_history, provenance.MART_HISTORY_SQL),
    "landed_row_fates": (provenance.landed_row_fates, provenance.LANDED_ROW_FATES_SQL),
    "complete_panel": (analysis.complete_panel, analysis.COMPLETE_PANEL_SQL),
    "pharma_budget_forecast": (analysis.pharma_budget_forecast, analysis.PHARMA_BUDGET_FORECAST_SQL),
    "series_correlations": (analysis.series_correlations, analysis.SERIES_CORRELATIONS_SQL),
    "national_pharma_spend": (rebuild.national_pharma_spend, rebuild.NATIONAL_PHARMA_SPEND_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    base = f"{data_root}/{scale}"
    df = job(spark, base)
    cols, expected = duck_rows(base, sql)
    assert df.columns == cols, (df.columns, cols)
    ok, why = same_rows([tuple(r) for r in df.collect()], expected)
    assert ok, why

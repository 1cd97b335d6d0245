"""From the public services to the marts in one call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelyard.catalogs import country_catalog, series_catalog
from panelyard.plans.audit import RunLog
from panelyard.plans.inputs import Warehouse
from panelyard.plans.refresh import Refresh, RefreshOptions
from panelyard.plans.store import SnapshotStore
from panelyard.schemas import LONG_MART, STAGED_OBS
from panelyard.sources.fetch import Endpoints, Transport, fetch_catalog, http_transport


def services_to_marts(spark: SparkSession, root: str, *, catalog: DataFrame | None = None, countries: DataFrame | None = None,
                      transport: Transport | None = None, endpoints: Endpoints = Endpoints(), staged: DataFrame | None = None,
                      mart: DataFrame | None = None, options: RefreshOptions | None = None) -> DataFrame:
    """Request every series of a catalog, store the responses, refresh all tables under ``root``; returns the wide mart.

    Without a catalog and countries the stock ones are requested over HTTP. The
    first call starts from ``staged`` and ``mart`` where these are given, later
    ones from what ``root`` holds. A request that fails is stored as a failed
    response and never stops the others. Fetching and each step of the refresh
    leave audit events with their rows in and out.
    """
    catalog = series_catalog(spark) if catalog is None else catalog
    countries = country_catalog(spark) if countries is None else countries
    store, log = SnapshotStore(spark, root), RunLog(spark, root)
    with log.step("fetch_services", rows_in=catalog.count()) as step:
        fetched = fetch_catalog(spark, catalog, countries, transport or http_transport(), store, log.run_id, endpoints)
        fetched = store.write("api_payloads", fetched, tag=str(log.run_id))
        step.rows_out = fetched.count()
    warehouse = Warehouse(spark, tables={
        "indicator_catalog": catalog, "country_list": countries, "api_payloads": fetched,
        "staged_obs": spark.createDataFrame([], STAGED_OBS) if staged is None else staged,
        "mart_rows": spark.createDataFrame([], LONG_MART) if mart is None else mart})
    return Refresh(spark, warehouse, store, log, options).run()

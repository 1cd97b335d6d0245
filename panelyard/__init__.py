"""panelyard: country-by-year indicator marts built as Spark jobs.

The library turns stored responses of statistical services (WHO GHO OData,
World Bank paged JSON, OECD SDMX-JSON cubes) and landed flat extracts into one
observation schema ``(country, year, indicator, value)``, settles conflicts by
source priority, keeps staging and mart tables with keyed upserts written as
snapshots, pivots the long mart into a wide country-year table and publishes
it as partitioned Parquet, a catalog table or a JDBC table, auditing every
step.

Sub-packages:

``functions``  column expressions: lenient numbers and years, text keys.
``sources``    table readers, payload decoders, fetchers, JDBC scans.
``operators``  DataFrame -> DataFrame building blocks (normalise, union,
               priority, upsert, pivot, profile, constraint checks).
``plans``      composed jobs: ingest, marts, publish, refresh, reports.
``streaming``  Structured Streaming versions of ingest and the step log.
"""

__version__ = "0.1.0"

"""Publishing the wide mart: partitioned Parquet with a catalog table, and JDBC.

Parquet export: each publish writes a new version folder under the export
root, partitioned by ``iso3`` and ``year`` (one file per partition), then
(re)creates the external table over that folder, recovers its partitions and
refreshes it. Readers of the table therefore see exactly this run's
partitions -- countries or years absent from the run are gone -- while older
versions stay on disk until their owner removes them.

An update (``update_parquet``) leaves most of an export as it is: only the
partitions that differ are written, to a new folder, and the catalog table then
takes these partitions from there. Until then readers see the old ones.

JDBC export: the reporting table is overwritten with key columns first, in
insert batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelyard.catalogs import wide_measures
from panelyard.plans.inputs import Warehouse
from panelyard.plans.marts import dimension_rows, wide_mart
from panelyard.schemas import wide_schema
from panelyard.session import fresh_dir, listing_parallelism, new_run_id
from panelyard.sources import jdbc

PARTITION_COLUMNS = ("iso3", "year")
KEY_FIRST = ("iso3", "country_name", "year")


def export_parquet(wide: DataFrame, export_root: str, partition_by: Sequence[str] = PARTITION_COLUMNS,
                   writers: int | None = None) -> str:
    """Write one new export version partitioned by ``partition_by``; returns its folder.

    Rows are hash-partitioned on the partition columns, so each output
    partition is written by exactly one task (one file per partition). The
    writer count is explicit -- by default the cluster's parallelism -- so
    adaptive execution does not fold the many small partitions into a single
    writing task.
    """
    path = f"{export_root.rstrip('/')}/{new_run_id()}"
    n = writers or wide.sparkSession.sparkContext.defaultParallelism
    (wide.repartition(n, *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path))
    return path


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def register_table(spark: SparkSession, location: str, schema: T.StructType, database: str, table: str,
                   partition_by: Sequence[str] = PARTITION_COLUMNS) -> str:
    """Create the database, drop and create the external table, recover partitions, refresh."""
    name = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING PARQUET "
              f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{location}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)
    return name


def read_published(spark: SparkSession, name: str, schema: T.StructType) -> DataFrame:
    """The published table with the wide mart's column order and types."""
    t = spark.table(name)
    return t.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def profile(df: DataFrame) -> DataFrame:
    """One row: rows, distinct countries, distinct years, first and last year."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("iso3").alias("countries"),
        F.countDistinct("year").alias("years"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
    )


def publish_parquet(spark: SparkSession, wide: DataFrame, export_root: str, database: str = "reporting",
                    table: str = "country_year_wide_ext", read_back: bool = True) -> tuple[DataFrame | None, DataFrame | None]:
    """Export, register and (unless ``read_back`` is off) read back; returns the published rows and their profile.

    The export has one folder per country and year, so recovering and
    reading its partitions lists thousands of small folders; the listing
    runs in a bounded number of tasks instead of one task per folder.
    """
    schema = wide.schema
    location = export_parquet(wide, export_root)
    with listing_parallelism(spark, 4 * spark.sparkContext.defaultParallelism):
        name = register_table(spark, location, schema, database, table)
        if not read_back:
            return None, None
        published = read_published(spark, name, schema)
        published = published.checkpoint()
    return published, profile(published)


def changed_partitions(published: DataFrame, wide: DataFrame) -> DataFrame:
    """``iso3``, ``year``, ``change`` and ``measures`` of rows of ``wide`` that are new or differ from the published ones.

    ``measures`` counts the values that differ beyond rounding, or, of an added
    row, the values that it has.
    """
    measures = [c for c in wide.columns if c not in KEY_FIRST]
    old = published.select(F.col("iso3").alias("_iso3"), F.col("year").alias("_year"), F.col("country_name").alias("_name"),
                           *(F.col(m).alias(f"_{i}") for i, m in enumerate(measures)))

    def same(a, b):
        near = F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b))
        return a.eqNullSafe(b) | F.coalesce((F.abs(a) < float("inf")) & (F.abs(b) < float("inf")) & near, F.lit(False))

    added = F.col("_iso3").isNull()
    number = sum((F.when(added, F.col(m).isNotNull()).otherwise(~same(F.col(m), F.col(f"_{i}"))).cast("int")
                  for i, m in enumerate(measures)), F.lit(0))
    found = wide.join(old, (F.col("iso3") == F.col("_iso3")) & (F.col("year") == F.col("_year")), "left").select(
        "iso3", "year", F.when(added, "added").otherwise("replaced").alias("change"), number.alias("measures"),
        (added | ~F.col("country_name").eqNullSafe(F.col("_name"))).alias("_other"))
    return found.where("_other or measures > 0").drop("_other")


def update_parquet(spark: SparkSession, wide: DataFrame, export_root: str, database: str = "reporting",
                   table: str = "country_year_wide_ext") -> DataFrame:
    """Bring a published table up to ``wide``, writing only new or changed countries and years; returns these.

    Countries and years that ``wide`` lacks leave the table. Files are never removed.
    """
    name, schema = f"{database}.{table}", wide.schema
    with listing_parallelism(spark, 4 * spark.sparkContext.defaultParallelism):
        published = read_published(spark, name, schema)
        changes = changed_partitions(published, wide).checkpoint()
        gone = published.join(wide, list(PARTITION_COLUMNS), "left_anti").select(*PARTITION_COLUMNS).collect()
        rows = changes.collect()  # one per partition, as the catalog holds them
        if rows:
            location = export_parquet(wide.join(changes.select(*PARTITION_COLUMNS), list(PARTITION_COLUMNS), "left_semi"), export_root)
            def placed(r: Row, word: str = "") -> str:
                return f"PARTITION (iso3 = '{r.iso3}', year = {r.year}) {word}LOCATION '{location}/iso3={r.iso3}/year={r.year}'"

            added = [placed(r) for r in rows if r.change == "added"]
            for lo in range(0, len(added), 500):
                spark.sql(f"ALTER TABLE {name} ADD {' '.join(added[lo:lo + 500])}")
            for r in rows:
                if r.change == "replaced":
                    spark.sql(f"ALTER TABLE {name} {placed(r, 'SET ')}")
        for r in gone:
            spark.sql(f"ALTER TABLE {name} DROP PARTITION (iso3 = '{r.iso3}', year = {r.year})")
        spark.catalog.refreshTable(name)
    return changes


def publish_jdbc(wide: DataFrame, url: str, table: str = "country_year_wide", driver: str | None = None) -> None:
    """Overwrite the reporting table with the wide mart, key columns first."""
    jdbc.write_table(wide, url, table, driver=driver, first=KEY_FIRST)


def _wide(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    wh = Warehouse(spark, base_dir)
    measures = wide_measures(wh.catalog)
    return wide_mart(wh.table("mart_rows"), dimension_rows(wh.countries), measures), measures


def publish_wide_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide mart exported as partitioned Parquet and read back through the catalog table."""
    wide, measures = _wide(spark, base_dir)
    rows, _profile = publish_parquet(spark, wide, fresh_dir(spark, "export"))
    return rows.orderBy("iso3", "year")


def embedded_url(label: str) -> str:
    """An in-memory Derby database visible only to this JVM."""
    return f"jdbc:derby:memory:{label}_{new_run_id().replace('-', '_')};create=true"


def publish_wide_jdbc(spark: SparkSession, base_dir: str, url: str | None = None,
                      driver: str | None = None) -> DataFrame:
    """The wide mart written over JDBC and read back from the reporting table.

    Without ``url``, an in-memory Derby database local to this JVM is used,
    so it opens no port.
    """
    wide, measures = _wide(spark, base_dir)
    if url is None:
        url, driver = embedded_url("reporting"), jdbc.DERBY_DRIVER
    publish_jdbc(wide, url, "country_year_wide", driver)
    back = jdbc.read_table(spark, url, "country_year_wide", driver=driver, partition_column="year",
                           schema=wide_schema(measures))
    return back.orderBy("iso3", "year")


def read_marts_jdbc(spark: SparkSession, url: str, long_table: str = "country_year_indicators",
                    dim_table: str = "dim_country", driver: str | None = None,
                    slices: int = 8) -> tuple[DataFrame, DataFrame]:
    """The long mart (in parallel slices by year) and the dimension, read over JDBC."""
    from panelyard.schemas import DIMENSION, LONG_MART

    long = jdbc.read_table(spark, url, long_table, driver=driver, partition_column="year",
                           num_partitions=slices, schema=LONG_MART)
    dim = jdbc.read_table(spark, url, dim_table, driver=driver, schema=DIMENSION)
    return long, dim

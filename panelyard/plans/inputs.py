"""The stored tables of one warehouse folder, read lazily by name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelyard.sources.payloads import parsed_responses, spread
from panelyard.sources.tables import read_optional, read_table


class Warehouse:
    """Lazy accessors for the tables in ``base_dir`` (``<name>.parquet`` each).

    ``tables`` take the place of stored ones; with all that a job needs there is no folder to read.
    """

    def __init__(self, spark: SparkSession, base_dir: str = "", tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.tables = tables or {}

    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.base_dir, name)

    def optional(self, name: str) -> DataFrame | None:
        return read_optional(self.spark, self.base_dir, name)

    @cached_property
    def countries(self) -> DataFrame:
        return self.table("country_list")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("indicator_catalog")

    @cached_property
    def payloads(self) -> DataFrame:
        return spread(self.table("api_payloads"))

    def responses(self, condition: str) -> DataFrame:
        """The stored responses that meet ``condition``, each parsed once into ``doc``."""
        return parsed_responses(self.payloads.where(condition))

    def staged(self, source: str) -> DataFrame:
        """Stored staging rows of one source, in the staging schema."""
        return (self.table("staged_obs").where(F.col("source") == F.lit(source))
                .select("country", "year", "indicator", "value", "load_ts"))

    def staged_besides(self, sources: Sequence[str]) -> DataFrame:
        """Stored staging rows of every source not in ``sources``, with their source."""
        return (self.table("staged_obs").where(~F.col("source").isin(*sources))
                .select("country", "year", "indicator", "value", "load_ts", "source"))

"""Loading the stored tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from restledger import schemas


def table_path(folder: str, name: str) -> str:
    """Path of one table in a table folder: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


@dataclass
class Tables:
    """The stored tables of one deployment, read lazily from ``folder``.

    Each attribute is a DataFrame; nothing is scanned until a job runs, and
    column pruning and date filters reach the Parquet scan.
    """

    spark: SparkSession
    folder: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def subjects(self) -> DataFrame:
        return self._get("subjects")

    @property
    def payloads(self) -> DataFrame:
        return self._get("payloads")

    @property
    def nights(self) -> DataFrame:
        return self._get("nights")

    @property
    def settings_kv(self) -> DataFrame:
        return self._get("settings_kv")

    @property
    def settings_requests(self) -> DataFrame:
        return self._get("settings_requests")

    @property
    def sync_state(self) -> DataFrame:
        return self._get("sync_state")

    def replace(self, **tables: DataFrame) -> "Tables":
        """The same tables with some replaced, e.g. nights as a store holds
        them or the roster narrowed to the subjects a batch touched."""
        other = Tables(self.spark, self.folder, dict(self._cache))
        other._cache.update(tables)
        return other


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)

"""Table readers: a folder of Parquet tables, files in any format, catalog tables, text."""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regweave.sources.storage import path_exists


class Tables:
    """Lazily opened Parquet tables of one folder, ``<folder>/<name>.parquet``.

    Opening a table only reads its footer; columns and filters chosen later are
    pushed into the scan by the optimizer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def _has(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.folder}/{name}.parquet")

    def _open(self, name: str) -> DataFrame:
        return file_scan(self.spark, f"{self.folder}/{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._open(name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame | None:
        """The table, or None when there is none of that name."""
        return self[name] if name in self._cache or self._has(name) else None

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables with some others in their place."""
        other = copy(self)
        other._cache = self._cache | tables
        return other

    def files(self, names: list[str]) -> list[str]:
        """Where the files of those of the tables lie that exist."""
        return [f"{self.folder}/{name}.parquet" for name in names if self._has(name)]


class CatalogTables(Tables):
    """The tables of a database that the session's catalog knows."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)

    def _has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.folder}.{name}")

    def _open(self, name: str) -> DataFrame:
        return catalog_scan(self.spark, self.folder, name)

    def files(self, names: list[str]) -> list[str]:
        return sorted({file.rsplit("/", 1)[0] for name in names if self._has(name) for file in self[name].inputFiles()})


def open_tables(spark: SparkSession, source: str | Tables) -> Tables:
    """``source`` itself, or the tables of that folder."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def file_scan(spark: SparkSession, path: str, format: str = "parquet",
              schema: StructType | str | None = None, **options) -> DataFrame:
    """Read files of any built-in format; a schema skips inference."""
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def catalog_scan(spark: SparkSession, database: str, table: str,
                 columns: list[str] | None = None) -> DataFrame:
    """Chosen columns of a catalog (Hive metastore) table."""
    df = spark.table(f"{database}.{table}")
    return df.select(*columns) if columns else df

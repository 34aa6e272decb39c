"""Tables stored as ``<folder>/<name>.parquet``, each a Parquet file or a folder of them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spoolhouse.sources.files import Folder
from spoolhouse.sources.increments import Increment
from spoolhouse.sources.lake import LakeTable

# Maps the shop database's table names to their export file names.
SHOP_TABLES = {
    "Parts": "src_parts",
    "Assemblies": "src_assemblies",
    "Scans": "src_scans",
}


@dataclass(frozen=True)
class TablePaths:
    """A folder of tables, with per-table overrides (such as lakehouse paths) in ``elsewhere``."""

    folder: str
    elsewhere: Mapping[str, str | DataFrame] = field(default_factory=dict)

    def locate(self, name: str) -> str | DataFrame:
        return self.elsewhere.get(name, f"{self.folder}/{name}.parquet")


Tables = str | TablePaths


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of the lake table at ``path``, falling back to plain Parquet."""
    table = LakeTable(spark, path)
    return table.read() if table.has_versions() else spark.read.parquet(path)


def read_table(spark: SparkSession, folder: Tables, name: str) -> DataFrame:
    paths = folder if isinstance(folder, TablePaths) else TablePaths(folder)
    source = paths.locate(name)
    return source if isinstance(source, DataFrame) else read_path(spark, source)


def read_tables(spark: SparkSession, folder: Tables, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


class FolderSource:
    """A source database exported to a folder. ``tables`` maps its table names to file names."""

    def __init__(
        self, spark: SparkSession, folder: str, tables: Mapping[str, str] = SHOP_TABLES
    ):
        self._folder = Folder(spark, folder)
        self._tables = tables

    def schema(self, table: str) -> StructType | None:
        if table not in self._tables or not self._folder.has(
            f"{self._tables[table]}.parquet"
        ):
            return None
        return self.read(table).schema

    def read(self, table: str, increment: Increment | None = None) -> DataFrame:
        df = read_table(self._folder.spark, self._folder.path, self._tables[table])
        return df.where(increment.condition()) if increment else df

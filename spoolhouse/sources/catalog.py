"""Parquet tables registered in the session catalog for SQL access."""

import re
import threading
import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from spoolhouse.functions.identifiers import quoted
from spoolhouse.sources.files import Folder, RunOwnedFolder
from spoolhouse.sources.schemas import (
    SchemaConflictError,
    conform_to_schema,
    evolve_schema,
)
from spoolhouse.sources.scratch import ScratchFolder
from spoolhouse.sources.written import WriteResult, write_rows

# Partition column for tables loaded through :meth:`Catalog.attach`.
LOAD_ID = "load_id"

# Name suffix of the staging table used in a table swap.
_REPLACEMENT_SUFFIX = "__with_replaced_loads"


class Catalog:
    """Reads and writes tables named ``schema.table``, storing their files under ``folder``.

    ``prefix`` is prepended to every schema name so that several environments can share one catalog.
    """

    def __init__(self, spark: SparkSession, folder: str, prefix: str = ""):
        self.spark = spark
        self._folder = Folder(spark, folder)
        self._prefix = prefix
        self._locks: dict[str, threading.Lock] = {}
        self._known_schemas: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Catalog":
        """Create an empty environment for a trial run, stored in the shared checkpoint folder."""
        return cls(
            spark,
            ScratchFolder(spark, "catalog").path,
            prefix=f"scratch_{uuid.uuid4().hex}_",
        )

    def sql_name(self, name: str) -> str:
        """Return the quoted, schema-qualified table name for use in SQL."""
        return ".".join(map(quoted, self._parts(name)))

    def exists(self, name: str) -> bool:
        """Check if the table exists, completing any pending :meth:`replace_loads` rename."""
        if self.spark.catalog.tableExists(self.sql_name(name)):
            return True
        if not self.spark.catalog.tableExists(
            self.sql_name(name + _REPLACEMENT_SUFFIX)
        ):
            return False
        self._alter(name + _REPLACEMENT_SUFFIX, f"RENAME TO {self.sql_name(name)}")
        return True

    def read(self, name: str) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.sql_name(name))
        return self.spark.table(self.sql_name(name))

    def replace(self, name: str, rows: DataFrame) -> int:
        """Create or atomically overwrite the table and return the new row count.

        Data is written to a new folder before the table location is updated, so ``rows`` may be
        read from the table itself and an interruption at any point loses no data.
        """
        if not self.exists(name):
            result = write_rows(rows, self.new_folder(name))
            self.create(name, result.schema, result.path)
            return result.row_count
        if self._partition_columns(name):
            raise SchemaConflictError(
                f"{name} is partitioned and can't be replaced in one step"
            )
        return self._move(name, self.read(name).schema, rows)

    def set_column(self, name: str, column_name: str, value: Column) -> int:
        """Add or recompute a column, preserving any partitioning, and return the row count.

        The whole table is rewritten to a new folder before each partition's location is updated.
        Rows never change partition, so an interruption can't lose or duplicate data.
        """
        existing_df = self.read(name)
        partition_cols = self._partition_columns(name)
        updated_df = existing_df.withColumn(column_name, value)
        if not partition_cols:
            return self._move(name, existing_df.schema, updated_df)
        if column_name.lower() in map(str.lower, partition_cols):
            raise SchemaConflictError(f"{name} is partitioned by {column_name}")

        folder = self.new_folder(name)
        result = write_rows(
            conform_to_schema(
                updated_df, evolve_schema(existing_df.schema, updated_df.schema)
            ),
            folder,
            partition_cols,
        )
        written_partitions = _list_partition_folders(folder, depth=len(partition_cols))
        if unregistered := set(written_partitions) - set(self._partitions(name)):
            raise SchemaConflictError(
                f"{name} spells its partitions otherwise than {min(unregistered)}"
            )
        self._add_columns(name, existing_df.schema, result.schema)
        spec = ", ".join(
            f"{quoted(key)} = :value_{i}" for i, key in enumerate(partition_cols)
        )
        for partition in written_partitions:
            values = (unquote(part.partition("=")[2]) for part in partition.split("/"))
            params = {f"value_{i}": value for i, value in enumerate(values)}
            location = f"{result.path}/{partition}"
            self._alter(
                name, f"PARTITION ({spec}) SET LOCATION :path", path=location, **params
            )
        self._alter(name, "SET LOCATION :path", path=result.path)
        return result.row_count

    def append(self, name: str, rows: DataFrame) -> None:
        """Append a small batch to a log table by column name, as a single file for atomicity."""
        with self._lock(name):
            if self.exists(name):
                schema = self._add_columns(name, self.read(name).schema, rows.schema)
                conform_to_schema(rows.coalesce(1), schema).write.insertInto(
                    self.sql_name(name)
                )
            else:
                self.replace(name, rows.coalesce(1))

    def new_folder(self, label: str) -> RunOwnedFolder:
        """Return a unique output folder for a single write."""
        return RunOwnedFolder(
            self.spark, f"{self._folder.location}/files", _escape_catalog_name(label)
        )

    def attach(self, name: str, batch: WriteResult, load_id: str) -> None:
        """Register files as the partition ``load_id``, creating the table or new columns first.

        This is a metadata-only operation, so a load of any size appears atomically without a copy.
        """
        with self._lock(name):
            if self.exists(name):
                self._add_columns(name, self.read(name).schema, batch.schema)
                self.add_loads(name, {load_id: batch.path})
            else:
                self.create_with_loads(name, batch.schema, {load_id: batch.path})

    def replace_loads(self, name: str, load_paths: Mapping[str, str]) -> None:
        """Replace a table's load partitions, keeping its schema. Old files are not deleted.

        A staging table is fully defined and then swapped in, so readers never see a partial update.
        """
        self.forget(name + _REPLACEMENT_SUFFIX)
        self.create_with_loads(
            name + _REPLACEMENT_SUFFIX, self.read(name).drop(LOAD_ID).schema, load_paths
        )
        self.forget(name)
        self.exists(name)

    def create_with_loads(
        self,
        name: str,
        schema: StructType,
        load_paths: Mapping[str, str],
        partition_col: str = LOAD_ID,
    ) -> None:
        """Create a table with one partition per load folder, with its ID in ``partition_col``."""
        table_schema = StructType([*schema, StructField(partition_col, StringType())])
        location = "/".join([self._folder.location, *self._parts(name)])
        self.create(name, table_schema, location, f"PARTITIONED BY ({partition_col})")
        self.add_loads(name, load_paths, partition_col)

    def add_loads(
        self, name: str, load_paths: Mapping[str, str], partition_col: str = LOAD_ID
    ) -> None:
        clauses, params = [], {}
        for i, (load_id, path) in enumerate(load_paths.items()):
            clauses.append(
                f"PARTITION ({partition_col} = :load_{i}) LOCATION :path_{i}"
            )
            params |= {f"load_{i}": load_id, f"path_{i}": path}
        if clauses:
            self._alter(name, f"ADD {' '.join(clauses)}", **params)

    def load_ids(self, name: str) -> list[str]:
        """Return load IDs from partition metadata, or an empty list if the table is missing."""
        partitions = self._partitions(name) if self.exists(name) else []
        return [unquote(partition.partition("=")[2]) for partition in partitions]

    def create(
        self, name: str, schema: StructType, path: str, layout_clause: str = ""
    ) -> None:
        """Create an external table over Parquet files."""
        self._create_schema(name)
        self.spark.sql(
            f"CREATE TABLE {self.sql_name(name)} ({schema.toDDL()}) "
            f"USING parquet {layout_clause} LOCATION :path",
            {"path": path},
        )

    def forget(self, name: str) -> None:
        """Drop an external table if it exists, leaving its data files in place."""
        if self.spark.catalog.tableExists(self.sql_name(name)):
            if self.spark.catalog.getTable(self.sql_name(name)).tableType != "EXTERNAL":
                raise SchemaConflictError(
                    f"{name} is not an external table, so it isn't dropped"
                )
            self.spark.sql(f"DROP TABLE {self.sql_name(name)}")

    def table_names(self, schema: str, pattern: str) -> list[str]:
        quoted_schema = quoted(_escape_catalog_name(self._prefix + schema))
        tables_df = self.spark.sql(
            f"SHOW TABLES IN {quoted_schema} LIKE :pattern", {"pattern": pattern}
        )
        return [row.tableName for row in tables_df.collect()]

    def define_view(self, name: str, query: str) -> None:
        """Create a view, or atomically replace its query."""
        self._create_schema(name)
        command = (
            "ALTER" if self.spark.catalog.tableExists(self.sql_name(name)) else "CREATE"
        )
        self.spark.sql(f"{command} VIEW {self.sql_name(name)} AS {query}")

    def view_text(self, name: str) -> str | None:
        exists = self.spark.catalog.tableExists(self.sql_name(name))
        return dict(self._describe(name)).get("View Text") if exists else None

    def _parts(self, name: str) -> tuple[str, str]:
        schema, table = name.split(".", 1) if "." in name else ("default", name)
        return _escape_catalog_name(self._prefix + schema), _escape_catalog_name(table)

    def _lock(self, name: str) -> threading.Lock:
        return self._locks.setdefault(self.sql_name(name), threading.Lock())

    def _create_schema(self, name: str) -> None:
        schema, _ = self._parts(name)
        if schema not in self._known_schemas:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION :path",
                {"path": f"{self._folder.location}/{schema}"},
            )
            self._known_schemas.add(schema)

    def _alter(self, name: str, clause: str, **params: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name(name)} {clause}", params)

    def _add_columns(
        self, name: str, existing_schema: StructType, incoming_schema: StructType
    ) -> StructType:
        evolved_schema = evolve_schema(existing_schema, incoming_schema)
        if new_fields := evolved_schema[len(existing_schema) :]:
            self._alter(name, f"ADD COLUMNS ({new_fields.toDDL()})")
        return evolved_schema

    def _move(self, name: str, existing_schema: StructType, rows: DataFrame) -> int:
        result = write_rows(
            conform_to_schema(rows, evolve_schema(existing_schema, rows.schema)),
            self.new_folder(name),
        )
        self._add_columns(name, existing_schema, result.schema)
        self._alter(name, "SET LOCATION :path", path=result.path)
        return result.row_count

    def _describe(self, name: str) -> list[tuple[str, str]]:
        metadata = self.spark.sql(f"DESCRIBE EXTENDED {self.sql_name(name)}").collect()
        return [(row.col_name, row.data_type) for row in metadata]

    def _partitions(self, name: str) -> list[str]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.sql_name(name)}").collect()
        return [row.partition for row in partitions]

    def _partition_columns(self, name: str) -> list[str]:
        """Return partition columns. Reject bucketed or non-Parquet tables as unsafe to rewrite."""
        metadata = self._describe(name)
        keys = [key for key, _ in metadata]
        if (
            dict(metadata).get("Provider", "").lower() != "parquet"
            or "Num Buckets" in keys
        ):
            raise SchemaConflictError(
                f"{name} is not a plain Parquet table and can't be rewritten"
            )
        if "# Partition Information" not in keys:
            return []
        return keys[keys.index("# Partition Information") + 2 : keys.index("")]


def _list_partition_folders(folder: Folder, depth: int) -> list[str]:
    """List partition paths, such as ``year=2025/month=1``, ``depth`` levels below ``folder``."""
    names = [name for name in folder.names() if "=" in name]
    if depth == 1:
        return names
    subfolders = {name: Folder(folder.spark, folder.child(name)) for name in names}
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in _list_partition_folders(subfolders[name], depth - 1)
    ]


def _escape_catalog_name(name: str) -> str:
    """Lowercase a name and hex-escape unsupported characters, e.g. a space as ``_x20_``.

    Catalogs accept only ASCII letters, digits and underscores.
    """
    return re.sub(
        r"\W", lambda match: f"_x{ord(match[0]):x}_", name, flags=re.ASCII
    ).lower()

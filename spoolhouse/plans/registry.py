"""The table registry: one manually maintained entry per source table, validated before loading."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spoolhouse.functions.identifiers import find_column
from spoolhouse.sources.control import control_frame, collect_control_rows
from spoolhouse.sources.folders import FolderSource, read_table
from spoolhouse.sources.increments import TableSource
from spoolhouse.sources.schemas import conform_to_schema

OVERWRITE = "overwrite"
APPEND = "append"
MERGE = "merge"

# All columns after the first two are optional.
REGISTRY_SCHEMA = """
    source_table string, destination_table string, load_type string, incremental_column string,
    watermark_column string, watermark_type string, merge_keys array<string>, lookback_days double
"""

SHARED_DESTINATION = "shared_destination"
_ERROR_FLAGS = ("bad_load_type", "missing_merge_key", SHARED_DESTINATION)


@dataclass(frozen=True)
class RegistryEntry:
    """Load configuration for one source table. ``faults`` lists its failed validation checks."""

    source_table: str
    destination_table: str
    load_type: str | None = OVERWRITE
    merge_keys: tuple[str, ...] = ()
    mark_column: str | None = None
    mark_type: str | None = None
    lookback: timedelta | int | None = None
    faults: tuple[str, ...] = ()

    def has_unusable_lookback(self, source_schema: StructType) -> bool:
        """Return whether a time-based lookback is set for a non-temporal watermark, or vice versa."""
        column_name = find_column(source_schema.names, self.mark_column)
        if column_name is None or self.lookback is None:
            return False
        data_type = self.mark_type or source_schema[column_name].dataType.simpleString()
        return data_type.startswith(("date", "timestamp")) != isinstance(
            self.lookback, timedelta
        )


def check_registry(registry: DataFrame) -> DataFrame:
    """Fill in defaults and flag the errors that can be detected from the registry alone.

    ``incremental_column`` is the default merge key and watermark column; ``merge_keys`` and
    ``watermark_column`` override it. Empty names are treated as null.
    """
    incremental_column = F.nullif("incremental_column", F.lit(""))
    explicit_keys = F.when(F.size("merge_keys") > 0, F.col("merge_keys"))
    load_type = F.coalesce("load_type", F.lit(""))
    return (
        conform_to_schema(registry, StructType.fromDDL(REGISTRY_SCHEMA))
        .withColumn(
            "merge_keys",
            explicit_keys.when(
                incremental_column.isNotNull(), F.array(incremental_column)
            ),
        )
        .withColumns(
            {
                "wanted_mark": F.coalesce(
                    F.nullif("watermark_column", F.lit("")), incremental_column
                ),
                "bad_load_type": ~load_type.isin(OVERWRITE, APPEND, MERGE),
                "missing_merge_key": (load_type == MERGE) & F.isnull("merge_keys"),
                SHARED_DESTINATION: F.count("*").over(
                    Window.partitionBy("destination_table")
                )
                > 1,
            }
        )
    )


def read_entries(registry: DataFrame) -> list[RegistryEntry]:
    """Return the registry entries with their validation errors, sorted by source table."""
    entries = [
        RegistryEntry(
            source_table=row.source_table,
            destination_table=row.destination_table,
            load_type=row.load_type,
            merge_keys=tuple(row.merge_keys or ()),
            mark_column=row.wanted_mark,
            mark_type=row.watermark_type or None,
            lookback=(
                None if row.lookback_days is None else timedelta(days=row.lookback_days)
            ),
            faults=tuple(flag for flag in _ERROR_FLAGS if row[flag]),
        )
        for row in collect_control_rows(check_registry(registry))
    ]
    return sorted(entries, key=lambda entry: entry.source_table)


def validate_registry(registry: DataFrame, source: TableSource) -> DataFrame:
    """Return every entry with its error flags, including checks against the source schemas.

    ``mark_column`` is the configured watermark column as named in the source. A column whose type
    is incompatible with the entry's lookback is reported as unknown.
    """
    resolved_sources = []
    for entry in read_entries(registry):
        if (schema := source.schema(entry.source_table)) is not None:
            usable_columns = [] if entry.has_unusable_lookback(schema) else schema.names
            resolved_sources.append(
                (
                    entry.source_table,
                    find_column(usable_columns, entry.mark_column),
                    True,
                )
            )
    sources_df = control_frame(
        registry.sparkSession,
        resolved_sources,
        "source_table string, mark_column string, found boolean",
    )
    is_unknown_watermark = (
        F.isnotnull("found") & F.isnotnull("wanted_mark") & F.isnull("mark_column")
    )
    flags = ["missing_source", *_ERROR_FLAGS, "unknown_mark_column"]
    return (
        check_registry(registry)
        .join(sources_df, "source_table", "left")
        .withColumns(
            {
                "missing_source": F.isnull("found"),
                "unknown_mark_column": is_unknown_watermark,
            }
        )
        .select(
            "source_table",
            *flags,
            "mark_column",
            (~F.greatest(*flags)).alias("is_valid"),
        )
    )


def registry_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a folder's registry against the source tables exported to the same folder."""
    registry = read_table(spark, folder, "table_registry")
    return validate_registry(registry, FolderSource(spark, folder))

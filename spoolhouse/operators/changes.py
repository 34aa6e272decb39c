"""Change data capture (CDC) log columns and watermark logic for incremental reads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spoolhouse.functions.positions import parse_position, position_text
from spoolhouse.operators.joins import lookup_join

DELETE, INSERT, UPDATE = 1, 2, 4
OPERATION_COUNTS = {
    INSERT: "insert_count",
    UPDATE: "update_count",
    DELETE: "delete_count",
}

INSTANCE_COLUMN = "capture_instance"

# An update logged as a delete and an insert has a single seqval, so the operation breaks the tie.
CHANGE_ORDER = ("start_lsn", "seqval", "operation")

# Deduplication key: rows that match on these columns represent the same change.
CHANGE_KEY = (*CHANGE_ORDER, INSTANCE_COLUMN)

# The selective column comes first, because Spark sorts fastest on the leading one.
RECORD_KEY = ("record_id", INSTANCE_COLUMN)

DESTINATION_SCHEMA = "dbo"


def is_operation(operation: int) -> Column:
    return F.col("operation") == operation


def operation_counts() -> list[Column]:
    """Return the ``insert_count``, ``update_count`` and ``delete_count`` aggregate expressions."""
    return [
        F.count_if(is_operation(code)).alias(name)
        for code, name in OPERATION_COUNTS.items()
    ]


def deduplicate_changes(
    changes: DataFrame, *columns: str | Column, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Select the change key and ``columns``, and drop duplicate rows.

    With ``sort_by``, deduplication uses a sort that leads with those columns. Downstream windows
    with the same ordering reuse the sort, and no additional hash table of changes is needed.
    """
    projected = changes.select(*CHANGE_KEY, *columns)
    if not sort_by:
        return projected.distinct()
    other_cols = [name for name in projected.columns if name not in sort_by]
    row_number = F.row_number().over(
        Window.partitionBy(*sort_by, *other_cols).orderBy(*sort_by)
    )
    return (
        projected.withColumn("_copy_no", row_number)
        .where("_copy_no = 1")
        .drop("_copy_no")
    )


def show_positions(rows: DataFrame, *names: str) -> DataFrame:
    """Format the named log sequence number (LSN) columns as strings."""
    return rows.withColumns({name: position_text(name) for name in names})


def filter_user_instances(instances: DataFrame) -> DataFrame:
    """Return the capture instances of user tables, excluding system objects."""
    return instances.where(~F.col("is_ms_shipped"))


def source_table_name() -> Column:
    """Return the captured table's name as ``schema.table``."""
    return F.concat_ws(".", "source_schema", "source_table").alias("source_table_name")


def destination_table() -> Column:
    """Return the name of a source table's change table, shared by all of its capture instances."""
    table = F.format_string("%s_%s__changes", "source_schema", "source_table")
    return F.concat_ws(".", F.lit(DESTINATION_SCHEMA), F.lower(table)).alias(
        "destination_table"
    )


def parse_watermarks(watermarks: DataFrame) -> DataFrame:
    """Parse a watermark log into ``(capture_instance, mark)``, dropping malformed rows."""
    return watermarks.select(
        F.col("cdc_table_name").alias(INSTANCE_COLUMN),
        parse_position(F.col("last_end_lsn_hex")).alias("mark"),
    ).where(F.isnotnull("mark"))


def compute_read_windows(instances: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return each user capture instance with the LSN to resume reading from.

    ``mark`` is the high watermark: the highest LSN ever logged, not necessarily the most recent.
    ``from_lsn`` is the watermark, falling back to the instance's minimum valid LSN. ``has_gap`` is
    true if the source has purged changes above the watermark.
    """
    high_watermarks = (
        parse_watermarks(watermarks)
        .groupBy(INSTANCE_COLUMN)
        .agg(F.max("mark").alias("mark"))
    )
    return (
        filter_user_instances(instances)
        .join(high_watermarks, INSTANCE_COLUMN, "left")
        .withColumn("from_lsn", F.coalesce("mark", "start_lsn"))
        .withColumn(
            "has_gap", F.coalesce(F.col("mark") < F.col("start_lsn"), F.lit(False))
        )
    )


def filter_pending_changes(changes: DataFrame, windows: DataFrame) -> DataFrame:
    """Return changes above each instance's watermark, or from its minimum valid LSN if it has none.

    The watermark is exclusive because the run that logged it already read the changes at that LSN.
    The minimum start LSN across all windows is also pushed down to the scan for file skipping.
    """
    bounds = windows.select(
        INSTANCE_COLUMN, "from_lsn", F.isnull("mark").alias("from_included")
    )
    min_lsn = bounds.agg(F.min("from_lsn")).first()[0]
    change_lsn = F.col("start_lsn")
    from_lsn = F.col("from_lsn")
    return lookup_join(
        changes.where(change_lsn >= F.lit(min_lsn)),
        bounds,
        [INSTANCE_COLUMN],
        "left_semi",
        (change_lsn > from_lsn) | (F.col("from_included") & (change_lsn == from_lsn)),
    )

"""Route, apply and aggregate CDC streams with late, out-of-order and duplicate rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spoolhouse.functions.times import hour_start
from spoolhouse.operators.changes import (
    CHANGE_KEY,
    INSTANCE_COLUMN,
    OPERATION_COUNTS,
    destination_table,
    operation_counts,
    source_table_name,
)
from spoolhouse.operators.dedupe import filter_new_keys
from spoolhouse.operators.joins import lookup_join
from spoolhouse.operators.versions import with_load_time
from spoolhouse.plans.capture_tables import name_streamed_load, read_horizons
from spoolhouse.plans.replicas import apply_changes
from spoolhouse.sources.catalog import LOAD_ID, Catalog
from spoolhouse.sources.control import collect_control_rows
from spoolhouse.sources.lake import LakeTable
from spoolhouse.sources.schemas import union_with_schema
from spoolhouse.sources.written import write_split
from spoolhouse.streaming.batches import MicroBatch, start
from spoolhouse.streaming.days import Days

# Fallback table for changes whose capture instance is missing from the source catalog.
UNROUTED = "unrouted"

# Columns needed for deduplication: the change key, plus the commit time for pruning.
_SEEN_COLUMNS = (*CHANGE_KEY, "commit_time")


def route_changes(changes: DataFrame, instances: DataFrame) -> DataFrame:
    """Add ``destination_table`` to each change and drop changes to system objects."""
    routes = instances.select(
        INSTANCE_COLUMN, "is_ms_shipped", source_table_name(), destination_table()
    )
    return (
        lookup_join(changes, routes, [INSTANCE_COLUMN], "left")
        .where(~F.col("is_ms_shipped").eqNullSafe(True))
        .drop("is_ms_shipped")
        .fillna({"destination_table": UNROUTED})
        .withColumnRenamed(INSTANCE_COLUMN, "cdc_table_name")
    )


def list_destinations(instances: DataFrame) -> list[str]:
    """Return the names of the tables that :func:`fan_out_changes` may write to."""
    destination_rows = collect_control_rows(instances.select(destination_table()))
    return sorted({UNROUTED, *[row.destination_table for row in destination_rows]})


def fan_out_changes(
    stream: DataFrame,
    instances: DataFrame,
    catalog: Catalog,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each change to its source table's change table, creating it on first write.

    Each batch is written once, regardless of the number of destinations. Changes already in a
    destination are skipped. This deduplicates across batches, makes it safe to replay a batch that
    was interrupted between two tables, and lets the capture job write to the same tables. Changes
    in an already compacted LSN range are also skipped.
    """

    def read_overlapping_loads(days: Days, destination: str) -> DataFrame | None:
        load_ids = list(filter(days.may_be_in, catalog.load_ids(destination)))
        if not load_ids:
            return None
        df = catalog.read(destination).where(F.col(LOAD_ID).isin(load_ids))
        return df.withColumnRenamed("cdc_table_name", INSTANCE_COLUMN)

    def process_batch(batch: MicroBatch) -> None:
        days = _get_batch_days(batch)
        destinations = list_destinations(instances)
        existing_dfs = [
            df
            for name in destinations
            if (df := read_overlapping_loads(days, name)) is not None
        ]
        new_changes = _deduplicate_new_changes(batch, days, existing_dfs)
        if (horizons := read_horizons(catalog)) is not None:
            is_compacted = F.col("start_lsn") <= F.col("horizon")
            new_changes = lookup_join(
                new_changes, horizons, [INSTANCE_COLUMN], "left_anti", is_compacted
            )
        routed_changes = with_load_time(route_changes(new_changes, instances))
        output_dir = catalog.new_folder(days.label)
        files_by_table = write_split(
            routed_changes, "destination_table", destinations, output_dir, ["start_lsn"]
        )
        for destination, files in files_by_table.items():
            load_id = name_streamed_load(catalog.load_ids(destination), days.label)
            catalog.attach(destination, files, load_id)
        if not files_by_table:
            output_dir.discard()

    return start(stream, checkpoint, process_batch, interval)


def replicate_changes(
    stream: DataFrame, replica: LakeTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Keep the latest change per record by log order, regardless of arrival order."""
    return start(
        stream, checkpoint, lambda batch: apply_changes(replica, batch.rows), interval
    )


def hourly_volume(changes: DataFrame) -> DataFrame:
    """Return operation counts and the maximum LSN per capture instance and commit hour."""
    hour = hour_start(F.col("commit_time")).alias("hour_start")
    return changes.groupBy(hour, INSTANCE_COLUMN).agg(
        *operation_counts(), F.max("start_lsn").alias("max_lsn")
    )


def count_changes(
    stream: DataFrame,
    seen: LakeTable,
    volume: LakeTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain :func:`hourly_volume` over distinct changes; late rows update their commit hour.

    ``seen`` stores each change key once. ``volume`` records a bookmark of how much of ``seen`` has
    been aggregated, so a failure between the two writes does not cause double counting.
    """
    return start(
        stream.select(*_SEEN_COLUMNS),
        checkpoint,
        partial(_update_hourly_volume, seen, volume),
        interval,
    )


def _get_batch_days(batch: MicroBatch) -> Days:
    return Days.of(batch.rows, "commit_time", "start_lsn")


def _deduplicate_new_changes(
    batch: MicroBatch, days: Days, existing_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Deduplicate the batch and drop stored changes. Both steps share one shuffle on the key."""
    existing_changes = union_with_schema(
        batch.rows.sparkSession, batch.rows.select(*_SEEN_COLUMNS).schema, existing_dfs
    )
    existing_keys = existing_changes.where(days.condition()).select(*CHANGE_KEY)
    return filter_new_keys(batch.rows.dropDuplicates(list(CHANGE_KEY)), existing_keys)


def _update_hourly_volume(
    seen: LakeTable, volume: LakeTable, batch: MicroBatch
) -> None:
    days = _get_batch_days(batch)
    existing_dfs = [seen.read_labelled(days.may_be_in)] if seen.exists() else []
    new_changes = _deduplicate_new_changes(batch, days, existing_dfs)
    seen.append(new_changes.sortWithinPartitions(days.counter), label=days.label)
    pending_changes = seen.read_appended(volume.version().notes.get("counted"))
    if pending_changes is None:
        hourly_counts = hourly_volume(seen.read())
    else:
        sum_exprs = [F.sum(name).alias(name) for name in OPERATION_COUNTS.values()]
        hourly_counts = (
            volume.read()
            .unionByName(hourly_volume(pending_changes))
            .groupBy("hour_start", INSTANCE_COLUMN)
            .agg(*sum_exprs, F.max("max_lsn").alias("max_lsn"))
        )
    volume.overwrite(hourly_counts, {"counted": seen.version().bookmark})

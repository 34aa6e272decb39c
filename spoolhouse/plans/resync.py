"""Resync replicas from snapshots after the source has purged changes that were never read."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column
from spoolhouse.functions.positions import POSITION_BYTES, format_position
from spoolhouse.operators.changes import (
    DELETE,
    INSERT,
    INSTANCE_COLUMN,
    compute_read_windows,
)
from spoolhouse.operators.normalize import snake_case_columns
from spoolhouse.plans.capture import capture
from spoolhouse.plans.capture_tables import (
    capture_registry,
    log_watermarks,
    read_gaps,
    read_watermarks,
)
from spoolhouse.plans.replicas import (
    Replicas,
    apply_changes,
    drop_uncaptured_values,
    refresh_replica,
    refresh_replicas,
)
from spoolhouse.plans.runs import DEFAULT_WORKERS, RunReport, attempt
from spoolhouse.sources.catalog import Catalog
from spoolhouse.sources.change_sources import ChangeSource, Snapshot
from spoolhouse.sources.control import collect_control_rows
from spoolhouse.sources.lake import LakeTable

# A snapshot includes the whole transaction at its LSN, so its rows sort after all of those changes.
_SNAPSHOT_SEQVAL = b"\xff" * POSITION_BYTES

# Replica metadata key for the LSN of the last snapshot.
_SNAPSHOT = "snapshot"


def resync(
    source: ChangeSource,
    catalog: Catalog,
    replicas: Replicas,
    take_snapshot: Callable[[str], Snapshot],
    workers: int = DEFAULT_WORKERS,
) -> RunReport:
    """Reload the replica of every instance with a gap, then resume capture and replication.

    ``take_snapshot`` receives the instance name. A gap stays unresolved until the replica has a
    snapshot taken after it, even if capture has moved past it, so an interrupted resync detects it
    again. If any reload fails, capture and replication are skipped.
    """

    def reload_replica(gap: Row) -> dict:
        instance = gap[INSTANCE_COLUMN]
        replica = replicas.table(instance)
        key = replicas.key(instance)
        snapshot = take_snapshot(instance)
        snapshot = replace(snapshot, rows=drop_uncaptured_values(snapshot.rows, gap))
        if snapshot.position < gap.resumes_at:
            raise ValueError("the snapshot is older than the end of the gap")
        # Apply stored changes first, since a snapshot only deletes records already in the replica.
        refresh_replica(catalog, replicas, gap)
        metadata = {_SNAPSHOT: format_position(snapshot.position)}
        counts = apply_changes(
            replica, _snapshot_to_changes(snapshot, replica, key), key, metadata
        )
        if gap.has_gap:
            log_watermarks(catalog, {instance: snapshot.position})
        return asdict(counts)

    outcomes = [
        attempt("resync", gap[INSTANCE_COLUMN], "replica", partial(reload_replica, gap))
        for gap in _find_unresolved_gaps(source, catalog, replicas)
    ]
    if not RunReport(outcomes).failures:
        outcomes += capture(source, catalog, workers=workers).outcomes
        outcomes += refresh_replicas(catalog, replicas, workers)
    return RunReport(outcomes)


def with_origin(records: DataFrame) -> DataFrame:
    """Add ``origin``: whether each replica row came from the last ``snapshot`` or the ``log``."""
    is_from_snapshot = F.col("seqval") == F.lit(_SNAPSHOT_SEQVAL)
    return records.withColumn(
        "origin", F.when(is_from_snapshot, "snapshot").otherwise("log")
    )


def _find_unresolved_gaps(
    source: ChangeSource, catalog: Catalog, replicas: Replicas
) -> list[Row]:
    """Return the instances whose watermark precedes a gap, or whose replica predates a skipped gap."""
    skipped_gaps = read_gaps(catalog).groupBy(
        F.col("cdc_table_name").alias(INSTANCE_COLUMN)
    )
    registry = capture_registry(source.instances, source.columns)
    gaps = (
        compute_read_windows(source.instances, read_watermarks(catalog))
        .join(
            skipped_gaps.agg(F.max("resumes_at").alias("passed_at")),
            INSTANCE_COLUMN,
            "left",
        )
        .withColumn("resumes_at", F.expr("IF(has_gap, start_lsn, passed_at)"))
        .where(F.isnotnull("resumes_at"))
        .select(INSTANCE_COLUMN, "has_gap", "resumes_at")
        .join(registry, F.col(INSTANCE_COLUMN) == F.col("cdc_table_name"))
    )

    def is_resolved(gap: Row) -> bool:
        last_snapshot_lsn = (
            replicas.table(gap[INSTANCE_COLUMN]).version().notes.get(_SNAPSHOT, "")
        )
        return not gap.has_gap and last_snapshot_lsn >= format_position(gap.resumes_at)

    return [gap for gap in sorted(collect_control_rows(gaps)) if not is_resolved(gap)]


def _snapshot_to_changes(
    snapshot: Snapshot, replica: LakeTable, key: Sequence[str]
) -> DataFrame:
    """Convert a snapshot to one transaction that deletes all replica records and inserts its rows."""
    changes = snake_case_columns(snapshot.rows).withColumn("operation", F.lit(INSERT))
    if replica.exists():
        deletes = replica.read().select(
            *map(column, key), F.lit(DELETE).alias("operation")
        )
        changes = changes.unionByName(deletes, allowMissingColumns=True)
    return changes.withColumns(
        {"start_lsn": F.lit(snapshot.position), "seqval": F.lit(_SNAPSHOT_SEQVAL)}
    )

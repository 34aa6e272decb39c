"""Maintain current-state replicas of CDC source tables by merging in their changes.

A deleted record is kept as a tombstone with the LSN of its delete. A row is only overwritten by a
later change, so applying changes is idempotent and order-independent.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import quoted, snake_case
from spoolhouse.functions.positions import format_position
from spoolhouse.operators.changes import CHANGE_ORDER, DELETE, RECORD_KEY
from spoolhouse.operators.merge import MergeRule, RowCounts, live_row_count, merge_into
from spoolhouse.operators.normalize import missing_columns, snake_case_columns
from spoolhouse.operators.versions import INGESTED_AT
from spoolhouse.plans.capture_tables import (
    registered_entries,
    stored_loads,
    streamed_loads,
)
from spoolhouse.plans.runs import (
    DEFAULT_WORKERS,
    SKIPPED,
    Outcome,
    attempt,
    side_by_side,
)
from spoolhouse.sources.catalog import LOAD_ID, Catalog
from spoolhouse.sources.files import Folder
from spoolhouse.sources.lake import LakeTable, CommitMetadata

DEFAULT_KEY = ("RecordId",)

# Change and load metadata columns in the change log that a replica doesn't need.
_CDC_ONLY_COLUMNS = (
    *("end_lsn", "update_mask", "commit_time"),
    *("source_table_name", "cdc_table_name", INGESTED_AT, LOAD_ID),
)

# Replica metadata keys: the LSN up to which captured loads have been applied, and the number of
# the last streamed load applied.
_APPLIED, _STREAMED = "applied", "streamed"


@dataclass(frozen=True)
class Replicas:
    """One replica per capture instance. ``keys`` lists primary keys other than ``DEFAULT_KEY``."""

    spark: SparkSession
    folder: str
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def table(self, instance: str) -> LakeTable:
        name = quote(instance, safe="")
        return LakeTable(self.spark, Folder(self.spark, self.folder).child(name))

    def key(self, instance: str) -> list[str]:
        return [snake_case(name) for name in self.keys.get(instance, DEFAULT_KEY)]


def apply_changes(
    replica: LakeTable,
    changes: DataFrame,
    key: Sequence[str] = RECORD_KEY,
    metadata: CommitMetadata | None = None,
) -> RowCounts:
    """Merge each record's latest change into the replica, unless the replica holds a later one.

    Columns are renamed to snake case. The default ``key`` supports a feed with multiple instances.
    """
    normalized_df = snake_case_columns(changes.drop(*_CDC_ONLY_COLUMNS))
    is_delete = f"operation = {DELETE}"
    select_exprs = [
        (
            quoted(name)
            if name in (*key, *CHANGE_ORDER)
            else f"IF({is_delete}, NULL, {quoted(name)}) AS {quoted(name)}"
        )
        for name in normalized_df.columns
    ]
    rule = MergeRule(
        key, CHANGE_ORDER, only_newer=True, skip_keyless=True, tombstone="is_deleted"
    )
    return merge_into(
        replica,
        normalized_df.selectExpr(*select_exprs, f"{is_delete} AS is_deleted"),
        rule,
        metadata,
    )


def get_active_records(replica: LakeTable) -> DataFrame:
    """Return the replica's rows excluding tombstones, mirroring the source table."""
    return replica.read().where(~F.col("is_deleted")).drop("is_deleted")


def refresh_replicas(
    catalog: Catalog, replicas: Replicas, workers: int = DEFAULT_WORKERS
) -> list[Outcome]:
    """Refresh the replica of every registered instance. Failures are isolated per replica."""

    def run_step(entry: Row) -> list[Outcome]:
        refresh = partial(refresh_replica, catalog, replicas, entry)
        return [attempt("replicate", entry.cdc_table_name, "replica", refresh)]

    steps = [partial(run_step, entry) for entry in registered_entries(catalog)]
    return side_by_side(catalog.spark, steps, workers)


def refresh_replica(catalog: Catalog, replicas: Replicas, entry: Row) -> dict:
    """Apply pending loads to a registry entry's replica and return the outcome fields."""
    instance = entry.cdc_table_name
    load_ids = catalog.load_ids(entry.destination_table)
    replica = replicas.table(instance)
    key = replicas.key(instance)
    pending_loads = get_pending_loads(replica, load_ids, instance)
    if not pending_loads:
        return asdict(RowCounts())

    is_pending = F.col(LOAD_ID).isin(pending_loads) & (
        F.col("cdc_table_name") == instance
    )
    changes = drop_uncaptured_values(
        catalog.read(entry.destination_table).where(is_pending), entry
    )
    if missing := missing_columns(snake_case_columns(changes), key):
        return {
            "status": SKIPPED,
            "detail": f"the key {', '.join(missing)} is not captured",
        }
    progress = {
        _APPLIED: max(
            map(format_position, stored_loads(load_ids, instance)), default=""
        ),
        _STREAMED: max(streamed_loads(load_ids).values(), default=-1),
    }
    counts = apply_changes(replica, changes, key, progress)
    return asdict(counts) | {"table_rows": live_row_count(replica.version())}


def get_pending_loads(
    replica: LakeTable, load_ids: Sequence[str], instance: str
) -> list[str]:
    """Return the IDs of the loads that may contain changes not yet applied to the replica."""
    metadata = replica.version().notes
    captured = stored_loads(load_ids, instance)
    streamed = streamed_loads(load_ids)
    return [
        *[
            load_id
            for end_lsn, load_id in captured.items()
            if format_position(end_lsn) > metadata.get(_APPLIED, "")
        ],
        *[
            load_id
            for load_id, load_number in streamed.items()
            if load_number > metadata.get(_STREAMED, -1)
        ],
    ]


def drop_uncaptured_values(df: DataFrame, entry: Row) -> DataFrame:
    """Drop the columns that the entry's instance doesn't capture, as CDC would never update them."""
    retained_columns = {*(entry.source_column_names or df.columns), *CHANGE_ORDER}
    return df.selectExpr(
        *[quoted(name) for name in df.columns if name in retained_columns]
    )

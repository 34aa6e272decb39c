"""Incrementally ingest source rows, unchanged, into append-only ``raw__`` landing tables.

The watermark is always derived from the landing table's own rows, so the two can't drift apart.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spoolhouse.functions.identifiers import column, find_column, snake_case
from spoolhouse.functions.times import literal, utc_now
from spoolhouse.operators.joins import equi_join
from spoolhouse.operators.merge import resolve_merge_key
from spoolhouse.operators.spans import is_within_spans, compute_spans
from spoolhouse.operators.versions import INGESTED_AT, with_load_time
from spoolhouse.plans.lakehouse import LANDING_PREFIX, Lakehouse
from spoolhouse.plans.registry import SHARED_DESTINATION, RegistryEntry, read_entries
from spoolhouse.plans.runs import (
    DEFAULT_WORKERS,
    REJECTED,
    SKIPPED,
    Outcome,
    Run,
    RunReport,
    attempt,
    side_by_side,
)
from spoolhouse.sources.increments import (
    Increment,
    TableSource,
    collect_aggregates,
    cast_watermark_column,
)
from spoolhouse.sources.lake import Bookmark, LakeTable, TableVersion
from spoolhouse.sources.schemas import conform_to_schema
from spoolhouse.sources.scratch import ScratchFolder

# Landing table metadata keys. Last load: run ID, load time, source columns and preceding version.
# Last full reload: load time and preceding version. Per watermark column: the version after which
# its maximum value was ingested.
_RUN = "run"
_LOADED_AT = "loaded_at"
SOURCE_COLUMNS = "columns"
_BEFORE_LOAD = "before_load"
RELOADED_AT = "reloaded_at"
_BEFORE_RELOAD = "before_reload"
_MAX_WATERMARK_KEY = "peak"


class MissingTableError(LookupError):
    """The table does not exist in the source."""


class InvalidEntryError(ValueError):
    """The registry entry is incompatible with its source table."""


@dataclass(frozen=True)
class Load:
    """The result of :func:`ingest_table`. ``increment`` is None if the whole table was read."""

    landing: LakeTable
    after: Bookmark
    through: int
    row_count: int
    mark_column: str | None
    increment: Increment | None

    def rows(self) -> DataFrame:
        """Read the rows this load appended to the landing table."""
        return self.landing.read_appended(self.after, self.through)

    def rows_with_reason(self) -> DataFrame:
        """Return the appended rows with a ``reason``: ``new`` unless a strict watermark would miss them.

        Such rows are ``undated`` (null), ``tie`` (equal to the watermark) or ``late`` (below it).
        """
        reason = F.lit("new")
        if self.increment:
            value = self.increment.value()
            watermark = literal(self.increment.mark)
            reason = (
                F.when(value == watermark, "tie")
                .when(value < watermark, "late")
                .otherwise(reason)
            )
        if self.mark_column:
            reason = F.when(
                cast_watermark_column(self.mark_column).isNull(), "undated"
            ).otherwise(reason)
        return self.rows().withColumn("reason", reason)


def ingest(
    lakehouse: Lakehouse,
    registry: DataFrame,
    source: TableSource,
    reload: bool = False,
    workers: int = DEFAULT_WORKERS,
) -> RunReport:
    """Ingest every registered table. Failures are isolated per table and restarts are idempotent."""
    entries = read_entries(registry)
    run = Run(lakehouse.spark, lakehouse.landing_folder, reload=reload)
    steps = [
        partial(ingest_entry, lakehouse, entry, source, run.id, reload)
        for entry in entries
    ]
    return run.close(side_by_side(lakehouse.spark, steps, workers))


def ingest_entry(
    lakehouse: Lakehouse,
    entry: RegistryEntry,
    source: TableSource,
    run_id: str,
    reload: bool = False,
) -> list[Outcome]:
    """Call :func:`ingest_table` as a run step. Only errors that affect ingestion reject an entry."""

    def run_step() -> dict:
        if SHARED_DESTINATION in entry.faults:
            return {"status": REJECTED, "detail": SHARED_DESTINATION}
        landing = lakehouse.landing(entry.destination_table)
        try:
            load = ingest_table(entry, source, landing, run_id, reload)
        except MissingTableError as error:
            return {"status": SKIPPED, "detail": str(error)}
        except InvalidEntryError as error:
            return {"status": REJECTED, "detail": str(error)}
        return {
            "inserted": load.row_count,
            "table_rows": landing.version(load.through).row_count,
        }

    return [
        attempt(
            "ingest",
            entry.source_table,
            LANDING_PREFIX + entry.destination_table,
            run_step,
        )
    ]


def ingest_table(
    entry: RegistryEntry,
    source: TableSource,
    landing: LakeTable,
    run_id: str | None = None,
    reload: bool = False,
) -> Load:
    """Append the source rows above the landing table's watermark, reading them only once.

    Without a watermark, all rows are appended. If ``reload`` is set or the table has no watermark
    column, the load is a full reload and supersedes all earlier rows, even if it is empty. A
    landing table accepts one load per ``run_id``, so a restart doesn't repeat a reload.
    """
    base_version = landing.version()
    if run_id is not None and base_version.notes.get(_RUN) == run_id:
        landing.announce()
        return Load(landing, base_version.bookmark, base_version.number, 0, None, None)
    schema = source.schema(entry.source_table)
    if schema is None:
        raise MissingTableError(f"the source has no table {entry.source_table}")
    if entry.has_unusable_lookback(schema):
        raise InvalidEntryError(
            f"the lookback doesn't suit the type of {entry.mark_column}"
        )

    watermark_column = find_column(schema.names, entry.mark_column)
    reload = reload or watermark_column is None
    watermark_key = f"{_MAX_WATERMARK_KEY} {watermark_column} {entry.mark_type}"
    watermark, scan_after, last_load_time = _get_watermark_state(
        landing, base_version, watermark_key, None if reload else entry
    )
    increment = watermark_column and Increment(
        watermark_column, watermark, entry.lookback, entry.mark_type
    )
    batch_df = source.read(entry.source_table, increment)
    load_time = _next_load_time(last_load_time)

    metadata = {
        _RUN: run_id,
        _LOADED_AT: load_time.isoformat(),
        SOURCE_COLUMNS: schema.names,
    }
    metadata |= {
        _BEFORE_LOAD: base_version.bookmark,
        watermark_key: base_version.bookmark,
    }
    if reload:
        metadata |= {
            RELOADED_AT: load_time.isoformat(),
            _BEFORE_RELOAD: base_version.bookmark,
        }
    with ExitStack() as stack:
        if entry.lookback is not None and base_version.number and not reload:
            # Unlike a batch read strictly above the watermark, this one may not hold a new maximum.
            metadata[watermark_key] = scan_after
            staged_df = stack.enter_context(
                ScratchFolder(landing.spark, "lookback")
            ).store(batch_df)
            batch_df = _filter_new_versions(
                staged_df, landing.read(), entry, watermark_column
            )
        row_count = landing.append(
            with_load_time(batch_df, load_time), metadata, even_if_empty=reload
        )
    if (end_version := landing.version().number) == base_version.number:
        landing.announce()
    applied_increment = None if watermark is None else increment
    return Load(
        landing,
        base_version.bookmark,
        end_version,
        row_count,
        watermark_column,
        applied_increment,
    )


def is_from_last_load(landing: LakeTable) -> Column:
    """Return whether a landing row, or a row curated from it, is from the last load. Never null."""
    return F.coalesce(
        F.col(INGESTED_AT) == _timestamp_from_metadata(landing, _LOADED_AT),
        F.lit(False),
    )


def is_since_reload(landing: LakeTable, version: int | None = None) -> Column:
    """Return whether a row was ingested in or after the last full reload, so isn't superseded."""
    if RELOADED_AT not in landing.version(version).notes:
        return F.lit(True)
    return F.col(INGESTED_AT) >= _timestamp_from_metadata(landing, RELOADED_AT, version)


def rows_since_reload(landing: LakeTable, version: TableVersion) -> DataFrame:
    """Read rows from the last full reload onward. Older files are skipped unless rewritten."""
    appended_df = landing.read_appended(
        version.notes.get(_BEFORE_RELOAD), version.number
    )
    if appended_df is not None:
        return appended_df
    return landing.read(version.number).where(is_since_reload(landing, version.number))


def assign_load_runs(
    source_df: DataFrame, loads: Sequence[Load], key: str
) -> DataFrame:
    """Add ``landed_run`` to an insert-only table: the 1-based index of the load that ingested each row.

    It is null for a row that committed after the watermark had already advanced past it.
    """
    load_key_dfs = [
        load.rows().select(key, F.lit(run_number).alias("landed_run"))
        for run_number, load in enumerate(loads, start=1)
    ]
    return source_df.join(reduce(DataFrame.union, load_key_dfs), key, "left")


def _timestamp_from_metadata(
    landing: LakeTable, metadata_key: str, version: int | None = None
) -> Column:
    iso_timestamp = landing.version(version).notes.get(metadata_key)
    return literal(iso_timestamp and datetime.fromisoformat(iso_timestamp))


def _next_load_time(last_load_time: datetime | None) -> datetime:
    """Return the current time, naive or aware like the last load's. Increases despite clock rollback."""
    if last_load_time is None:
        return utc_now()
    now = datetime.now(UTC) if last_load_time.tzinfo else utc_now()
    return max(now, last_load_time + timedelta(microseconds=1))


def _get_watermark_state(
    landing: LakeTable,
    base_version: TableVersion,
    watermark_key: str,
    entry: RegistryEntry | None,
) -> tuple[Any, Bookmark | None, datetime | None]:
    """Return the entry's watermark, the version after which it was ingested, and the last load time.

    Only files appended after the recorded bookmark are read, and none if the metadata is enough.
    """
    loaded_at_iso = base_version.notes.get(_LOADED_AT)
    last_load_time = loaded_at_iso and datetime.fromisoformat(loaded_at_iso)
    if not base_version.number or (entry is None and last_load_time):
        return None, None, last_load_time

    def column_or_null(name: str | None, data_type: str | None = None) -> Column:
        existing_column = find_column(base_version.schema.names, name)
        return (
            cast_watermark_column(name, data_type)
            if existing_column
            else F.lit(None).cast("int")
        )

    scan_after = base_version.notes.get(watermark_key)
    before_load = base_version.notes.get(_BEFORE_LOAD)
    appended_df = landing.read_appended(scan_after)
    watermark_agg = F.max(
        column_or_null(entry.mark_column, entry.mark_type)
        if entry
        else column_or_null(None)
    )
    watermark, max_ingested_at = collect_aggregates(
        landing.read() if appended_df is None else appended_df,
        watermark_agg,
        F.max(column_or_null(INGESTED_AT)),
    )
    if entry and entry.lookback is not None and before_load != scan_after:
        last_load_df = landing.read_appended(before_load)
        if last_load_df is not None and collect_aggregates(
            last_load_df, watermark_agg
        ) == [watermark]:
            scan_after = before_load
    return watermark, scan_after, max_ingested_at or last_load_time


def _filter_new_versions(
    batch_df: DataFrame,
    landing_df: DataFrame,
    entry: RegistryEntry,
    watermark_column: str,
) -> DataFrame:
    """Drop already ingested rows, matching on merge key plus row version (or watermark if absent).

    Only the ranges of the landing table that cover the batch's versions are read, and rows with no
    match in the batch are filtered out before deduplication.
    """
    source_names = {snake_case(name): name for name in batch_df.columns}
    keys = [
        source_names[resolve_merge_key(list(source_names), key)]
        for key in entry.merge_keys or ["id"]
    ]
    version_column = source_names.get("row_version", watermark_column)
    batch_keys = batch_df.select(*map(column, dict.fromkeys([*keys, version_column])))
    is_candidate = (
        is_within_spans(version_column, compute_spans(batch_df, version_column))
        | column(version_column).isNull()
    )
    candidate_keys = conform_to_schema(landing_df, batch_keys.schema).where(
        is_candidate
    )
    existing_keys = equi_join(
        candidate_keys, batch_keys, batch_keys.columns, "left_semi", nulls_match=True
    ).distinct()
    return equi_join(
        batch_df, existing_keys, batch_keys.columns, "left_anti", nulls_match=True
    )

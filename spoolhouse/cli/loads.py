"""Commands that load the lakehouse described in a settings file."""

from typing import Any

from spoolhouse.cli.common import add_command, finish, open_lakehouse
from spoolhouse.plans.capture_tables import capture_status
from spoolhouse.plans.curate import curate as curate_tables
from spoolhouse.plans.ingest import ingest as ingest_tables
from spoolhouse.plans.refresh import refresh as refresh_lakehouse
from spoolhouse.plans.registry import validate_registry
from spoolhouse.plans.resync import resync as resync_replicas
from spoolhouse.plans.runs import RunReport
from spoolhouse.settings import SettingsError
from spoolhouse.sources.control import MAX_CONTROL_ROWS


def add_commands(subparsers: Any) -> None:
    for handler in (
        refresh,
        validate,
        ingest,
        curate,
        capture,
        status,
        resync,
        clean_names,
    ):
        parser = add_command(subparsers, handler)
        parser.add_argument("settings_file")
        if handler in (refresh, ingest):
            parser.add_argument(
                "--reload", action="store_true", help="fetch every table whole"
            )
        if handler is curate:
            parser.add_argument(
                "--rebuild", action="store_true", help="read every landing whole"
            )


def refresh(settings_file: str, reload: bool) -> int:
    """Run all configured loads, or resume an interrupted run."""
    settings, lakehouse = open_lakehouse(settings_file)
    tables = settings.tables and settings.tables.open(lakehouse.spark, reload)
    changes = settings.changes and settings.changes.open(lakehouse.spark)
    name_jobs = [job.open() for job in settings.names]
    report = refresh_lakehouse(
        lakehouse, tables, changes, name_jobs, settings.lakehouse.workers
    )
    return finish(lakehouse, report)


def validate(settings_file: str) -> int:
    """Validate the table registry against the source without loading any data."""
    settings, lakehouse = open_lakehouse(settings_file, "tables")
    tables = settings.tables.open(lakehouse.spark)
    validation_df = validate_registry(tables.registry, tables.source)
    validation_df.orderBy("source_table").show(MAX_CONTROL_ROWS, truncate=False)
    return 0 if validation_df.where("NOT is_valid").isEmpty() else 1


def ingest(settings_file: str, reload: bool) -> int:
    """Ingest new rows from each registered table into its landing table."""
    settings, lakehouse = open_lakehouse(settings_file, "tables")
    tables = settings.tables.open(lakehouse.spark)
    workers = settings.lakehouse.workers
    report = ingest_tables(lakehouse, tables.registry, tables.source, reload, workers)
    return finish(lakehouse, report)


def curate(settings_file: str, rebuild: bool) -> int:
    """Update each curated table from its landing table."""
    settings, lakehouse = open_lakehouse(settings_file, "tables")
    tables = settings.tables
    workers = settings.lakehouse.workers
    registry = tables.read_registry(lakehouse.spark)
    lookups = tables.lookups(lakehouse.spark)
    report = curate_tables(
        lakehouse, registry, lookups, tables.source_name, rebuild, workers
    )
    return finish(lakehouse, report)


def capture(settings_file: str) -> int:
    """Append each CDC table's new changes to its change table."""
    settings, lakehouse = open_lakehouse(settings_file, "changes")
    changes = settings.changes.open(lakehouse.spark)
    return finish(
        lakehouse, RunReport(changes.run(lakehouse, settings.lakehouse.workers))
    )


def status(settings_file: str) -> None:
    """Show each CDC table's watermark and number of stored changes."""
    settings, lakehouse = open_lakehouse(settings_file, "changes")
    status_df = capture_status(
        lakehouse.catalog, settings.changes.open(lakehouse.spark).source.instances
    )
    summary_df = status_df.drop("earlier_rows", "later_rows").orderBy("cdc_table_name")
    summary_df.show(MAX_CONTROL_ROWS, truncate=False)


def resync(settings_file: str) -> int:
    """Reload the replica of each table whose unread changes were purged, then resume CDC."""
    settings, lakehouse = open_lakehouse(settings_file, "changes")
    if settings.changes.source.folder:
        raise SettingsError("a resync needs a database to take snapshots from")
    source = settings.changes.open(lakehouse.spark).source
    replicas = lakehouse.replicas(settings.changes.record_keys)
    workers = settings.lakehouse.workers
    report = resync_replicas(
        source, lakehouse.catalog, replicas, source.snapshot, workers
    )
    return finish(lakehouse, report)


def clean_names(settings_file: str) -> int:
    """Add or recompute the cleaned name column of each configured table."""
    settings, lakehouse = open_lakehouse(settings_file, "names")
    outcomes = [
        outcome for job in settings.names for outcome in job.open().run(lakehouse)
    ]
    return finish(lakehouse, RunReport(outcomes))

"""Table maintenance commands for the lakehouse described in a settings file."""

from datetime import datetime
from typing import Any

from spoolhouse.cli.common import add_command, finish, open_lakehouse
from spoolhouse.plans import upkeep
from spoolhouse.plans.compaction import compact_changes


def add_commands(subparsers: Any) -> None:
    handlers = (adopt, undo, compact_landing, compact_log)
    parsers = {handler: add_command(subparsers, handler) for handler in handlers}
    for handler, parser in parsers.items():
        parser.add_argument("settings_file")
        if handler is not compact_log:
            parser.add_argument("destination", help="the table's name in the registry")
    parsers[adopt].add_argument("parquet_path")
    parsers[compact_landing].add_argument("--version-column", default="RowVersion")
    parsers[compact_log].add_argument("keep_from", type=datetime.fromisoformat)


def adopt(settings_file: str, destination: str, parquet_path: str) -> None:
    """Initialize a landing table from existing Parquet files without copying them."""
    _, lakehouse = open_lakehouse(settings_file)
    lakehouse.landing(destination).adopt(parquet_path)


def undo(settings_file: str, destination: str) -> None:
    """Roll back the last load of a curated table."""
    _, lakehouse = open_lakehouse(settings_file)
    upkeep.restore_previous_load(lakehouse.curated(destination))


def compact_landing(settings_file: str, destination: str, version_column: str) -> None:
    """Rewrite a landing table to remove replayed and duplicate rows."""
    _, lakehouse = open_lakehouse(settings_file)
    upkeep.compact_landing(lakehouse.landing(destination), version_column)


def compact_log(settings_file: str, keep_from: datetime) -> int:
    """Compact stored changes older than a cutoff into one row per live record."""
    settings, lakehouse = open_lakehouse(settings_file, "changes")
    replicas = lakehouse.replicas(settings.changes.record_keys)
    workers = settings.lakehouse.workers
    return finish(
        lakehouse, compact_changes(lakehouse.catalog, replicas, keep_from, workers)
    )

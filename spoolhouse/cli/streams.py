"""Command that streams Parquet files from an input directory into a table."""

from functools import partial
from typing import Any

from spoolhouse.cli.common import add_command, open_lakehouse
from spoolhouse.settings import SettingsError
from spoolhouse.streaming import changes, schemas, tables
from spoolhouse.streaming.batches import read_file_stream

# Default source schema for each job, used unless --schema is given.
_SOURCE_SCHEMAS = {
    "land": schemas.SCANS_SCHEMA,
    "merge": schemas.LANDED_PARTS_SCHEMA,
    "enrich": schemas.LANDED_PARTS_SCHEMA,
    "fan-out": schemas.CHANGES_SCHEMA,
    "replicate": schemas.CHANGES_SCHEMA,
    "count": schemas.CHANGES_SCHEMA,
}


def add_commands(subparsers: Any) -> None:
    parser = add_command(subparsers, stream)
    parser.add_argument("settings_file")
    parser.add_argument("job", choices=_SOURCE_SCHEMAS)
    parser.add_argument("inbox", help="the folder in which files arrive")
    parser.add_argument("name", help="names the target table and the saved progress")
    parser.add_argument("--schema", help="the columns of the files, as DDL")
    parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop when caught up"
    )


def stream(
    settings_file: str,
    job: str,
    inbox: str,
    name: str,
    schema: str | None,
    interval: str | None,
) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    settings, lakehouse = open_lakehouse(settings_file)
    target = lakehouse.curated(name)
    match job:
        case "land":
            start_query = partial(tables.land_arrivals, landing=lakehouse.landing(name))
        case "merge":
            quarantine = lakehouse.curated(f"{name}__quarantine")
            start_query = partial(
                tables.merge_arrivals, curated=target, quarantine=quarantine
            )
        case "enrich":
            lookups = settings.require("tables").lookups(lakehouse.spark)
            if lookups is None:
                raise SettingsError("enriching needs nps_sizes and wall_factors")
            start_query = partial(
                tables.enrich_arrivals, enriched=target, lookups=lookups
            )
        case "fan-out":
            instances = (
                settings.require("changes").open(lakehouse.spark).source.instances
            )
            start_query = partial(
                changes.fan_out_changes, instances=instances, catalog=lakehouse.catalog
            )
        case "replicate":
            start_query = partial(changes.replicate_changes, replica=target)
        case "count":
            seen_table = lakehouse.curated(f"{name}__seen")
            start_query = partial(changes.count_changes, seen=seen_table, volume=target)

    stream_df = read_file_stream(lakehouse.spark, inbox, schema or _SOURCE_SCHEMAS[job])
    checkpoint = lakehouse.checkpoint(f"{job}-{name}")
    start_query(stream_df, checkpoint=checkpoint, interval=interval).awaitTermination()

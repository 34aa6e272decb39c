"""Shared helpers for CLI commands."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable
from typing import Any

from spoolhouse.plans.lakehouse import Lakehouse
from spoolhouse.plans.runs import RunReport
from spoolhouse.session import build_session
from spoolhouse.settings import Settings

logger = logging.getLogger(__name__)


def add_command(subparsers: Any, handler: Callable[..., int | None]) -> ArgumentParser:
    """Register a subcommand using the handler's name and docstring.

    Parsed arguments are passed to the handler by keyword, so their names must match its parameters.
    """
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def open_lakehouse(
    settings_file: str, *required_sections: str
) -> tuple[Settings, Lakehouse]:
    """Validate the settings before starting Spark, then open the lakehouse."""
    settings = Settings.read(settings_file)
    for section in required_sections:
        settings.require(section)
    spark = build_session(settings=settings.spark)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        logger.warning(
            "without a metastore, the next session won't find the catalog's tables"
        )
    return settings, settings.lakehouse.open(spark)


def finish(lakehouse: Lakehouse, report: RunReport) -> int:
    """Show a run's outcomes and return the command's exit code."""
    report.to_frame(lakehouse.spark).show(len(report.outcomes), truncate=False)
    return 1 if report.failures else 0

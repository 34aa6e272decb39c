"""Commands that run a report on a directory of Parquet tables."""

from typing import Any

from spoolhouse.cli.common import add_command, open_lakehouse
from spoolhouse.plans.capture_tables import read_change_log
from spoolhouse.reports.index import REPORTS
from spoolhouse.session import build_session
from spoolhouse.sources.folders import TablePaths


def add_commands(subparsers: Any) -> None:
    add_command(subparsers, list_reports)
    parser = add_command(subparsers, report)
    parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="see list-reports"
    )
    parser.add_argument("folder", help="holds each input as <table>.parquet")
    parser.add_argument(
        "--input",
        dest="elsewhere",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "PATH"),
        help="take one input from another Parquet or lake table, such as a landing",
    )
    parser.add_argument(
        "--stored-changes",
        metavar="SETTINGS_FILE",
        help="take cdc_changes from the change tables of this lakehouse",
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )


def list_reports() -> None:
    """List the available reports and their descriptions."""
    for name, report_func in REPORTS.items():
        print(f"{name:28}{report_func.__doc__.splitlines()[0]}")


def report(
    name: str,
    folder: str,
    elsewhere: list[list[str]],
    stored_changes: str | None,
    output: str | None,
) -> None:
    """Write a report as Parquet, or show its first rows."""
    input_overrides = dict(elsewhere)
    if stored_changes:
        _, lakehouse = open_lakehouse(stored_changes)
        input_overrides["cdc_changes"] = read_change_log(lakehouse.catalog)
    report_df = REPORTS[name](build_session(), TablePaths(folder, input_overrides))
    if output:
        report_df.write.parquet(output)
    else:
        report_df.show()

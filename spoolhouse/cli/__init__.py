"""Command-line interface. Exits with 0 on success, 1 if a table failed and 2 on a usage error."""

import argparse
import logging
from collections.abc import Sequence

from spoolhouse.cli import loads, reports, streams, upkeep
from spoolhouse.settings import SettingsError


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        "spoolhouse", description="Load and report on a lakehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (loads, streams, upkeep, reports):
        module.add_commands(subparsers)
    args = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spoolhouse").setLevel(logging.INFO)
    try:
        return args.pop("run")(**args) or 0
    except SettingsError as error:
        parser.error(str(error))

"""Tests for settings file parsing and the CLI commands."""

from pathlib import Path

import pytest

from spoolhouse.cli import main
from spoolhouse.reports.index import REPORTS
from spoolhouse.settings import Settings, SettingsError, read_input
from tests.support import collect_sorted

EXAMPLE_SETTINGS_PATH = Path(__file__).parents[1] / "examples" / "lakehouse.toml"


def test_example_settings_read_credentials_from_environment(monkeypatch):
    source = Settings.read(EXAMPLE_SETTINGS_PATH).tables.source
    # Dummy credentials, used only by this test.
    monkeypatch.setenv("SHOP_USER", "reader")
    monkeypatch.delenv("SHOP_PASSWORD", raising=False)
    with pytest.raises(SettingsError, match="SHOP_PASSWORD"):
        source.connection()
    monkeypatch.setenv("SHOP_PASSWORD", "hunter2")
    connection = source.connection()
    assert (connection.user, connection.password) == ("reader", "hunter2")
    assert (connection.fetch_size, connection.max_connections) == (200_000, 16)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("lakehouse = { folder = 'x', wokers = 2 }", "unknown keys: wokers"),
        ("lakehouse = { workers = 2 }", "incomplete"),
        ("lakehouse.folder = 'x'", "needs the section [changes]"),
        ("lakehouse.folder = 'x'\nchanges.source = {}", "either a folder or a url"),
        ("lakehouse =", "can't be read"),
    ],
)
def test_invalid_settings_exit_with_usage_error(tmp_path, capsys, text, complaint):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit, match="2"):
        main(["capture", str(tmp_path / "settings.toml")])
    assert complaint in capsys.readouterr().err


def test_read_input_uses_configured_format(spark, tmp_path):
    (tmp_path / "registry.csv").write_text("source_table,load_type\nParts,merge\n")
    input_config = {
        "path": str(tmp_path / "registry.csv"),
        "format": "csv",
        "header": True,
    }
    assert collect_sorted(read_input(spark, input_config), "load_type") == [("merge",)]


def test_reports_are_listed_and_written(spark, data_dir, tmp_path, capsys):
    main(["list-reports"])
    assert len(capsys.readouterr().out.splitlines()) == len(REPORTS)
    output = str(tmp_path / "result")
    main(["report", "name_rule_impact", str(data_dir / "sf0.001"), "--output", output])
    assert spark.read.parquet(output).count() == 6


def test_report_reads_lake_table(spark, table, tmp_path):
    table.overwrite(spark.range(9))
    table.overwrite(spark.range(4))
    output = str(tmp_path / "result")
    main(
        [
            "report",
            "column_profile",
            ".",
            "--input",
            "raw_parts",
            table.path,
            "--output",
            output,
        ]
    )
    assert collect_sorted(spark.read.parquet(output), "column_name", "row_count") == [
        ("id", 4)
    ]

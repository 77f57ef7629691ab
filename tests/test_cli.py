"""Tests for the command-line interface."""

import csv
import re
from pathlib import Path

import pytest

from provendor import cli
from provendor.catalog import COMMANDS_BY_NAME

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_and_describes_every_command(capsys):
    parser = cli.build_parser()
    for name in COMMANDS_BY_NAME:
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert (
            COMMANDS_BY_NAME[name].__doc__.split("``")[0].splitlines()[0]
            in capsys.readouterr().out
        )


def test_documented_commands_match_catalog():
    commands_doc = (Path(__file__).parents[1] / "docs" / "commands.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)` \|", commands_doc, re.MULTILINE) == list(
        COMMANDS_BY_NAME
    )


def test_saves_date_filtered_report_as_csv(small_dir, out):
    date_range_args = ["--start", "2025-01-01", "--end", "2025-02-28"]
    cli.main(
        [
            "monthly_orders",
            "--data-dir",
            small_dir,
            *date_range_args,
            "--save",
            out,
            "--format",
            "csv",
        ]
    )
    rows = [
        row
        for path in Path(out).glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert sorted(row["month"] for row in rows) == ["2025-01-01", "2025-02-01"]


def test_run_sql_prints_parameterized_query_result(small_dir, capsys):
    statement = "SELECT DISTINCT lower(category) FROM suppliers WHERE category = ?"
    cli.main(
        [
            "run_sql",
            "--data-dir",
            small_dir,
            "--statement",
            statement,
            "--parameters",
            "Logistics",
        ]
    )
    assert "logistics" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(out, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["monthly_orders", "--data-dir", out])
    assert capsys.readouterr().err == f"provendor: Missing in {out}: purchase_orders\n"

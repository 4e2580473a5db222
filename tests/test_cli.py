"""Tests for the command-line interface."""

import json

import pytest

from tallywatch import cli, jobs
from tallywatch.sources import VersionedFolder
from tests.worked_case import WORKED_CASE_TABLES


def run(spark, *args) -> int:
    return cli.main([str(arg) for arg in args], spark)


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for job_name in jobs.__all__:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "--source" in capsys.readouterr().out


def test_job_that_writes_data_requires_output_option(capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.build_parser().parse_args(["refresh_and_publish", "--source", "warehouse"])
    assert "required: --output" in capsys.readouterr().err


def test_options_are_passed_to_job_and_result_is_saved(spark, warehouse, tmp_path):
    source = warehouse(**WORKED_CASE_TABLES)
    output_path = tmp_path / "floors.json"
    empty_exclusions_override = (
        f"excluded_accounts={warehouse()}/excluded_accounts.parquet"
    )
    options = [
        "--table",
        empty_exclusions_override,
        "--floors",
        10,
        60,
        "--save",
        output_path,
    ]
    assert run(spark, "amount_floor_backtest", "--source", source, *options) == 0
    lines = [
        line
        for file in output_path.glob("part-*")
        for line in file.read_text().splitlines()
    ]
    actual = {
        (r["rule_id"], r["floor_usd"]): r["alerts_saved"]
        for r in map(json.loads, lines)
    }
    assert actual == {("R1", 10): 0, ("R1", 60): 3, ("R2", 10): 0, ("R2", 60): 0}


def test_exit_code_indicates_whether_refresh_was_blocked(
    spark, warehouse, tmp_path, capsys
):
    command = [
        "refresh_and_publish",
        "--source",
        warehouse(**WORKED_CASE_TABLES),
        "--output",
        tmp_path,
    ]
    assert run(spark, *command, "--report-dates", "2020-01-01") == 1
    assert VersionedFolder(spark, tmp_path).latest() is None

    assert run(spark, *command, "--report-dates", "2026-08-19") == 0
    assert VersionedFolder(spark, tmp_path).latest().label == "2026-08-19"
    assert "topRulesByWeek" in capsys.readouterr().out

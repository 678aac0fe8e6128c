"""Tests for CLI arguments, output and exit codes."""

import json
from pathlib import Path

import pytest

from hourmart.cli import main
from tests import small_firm

pytestmark = pytest.mark.usefixtures("spark")


def test_failed_checks_set_exit_code(small_source, warehouse, capsys):
    path_args = ["--source", small_source(), "--target", warehouse.root]
    assert main(["build", *path_args]) == 1
    assert "skipped table fct_timesheet_monthly" in capsys.readouterr().out
    assert main(["build", *path_args, "--severity", "warn"]) == 0
    assert main(["check", *path_args]) == 1
    assert (
        "hours fails daily_hours: 1\n38 of 39 checks passed" in capsys.readouterr().out
    )


def test_star_only_build_and_check_succeed_on_clean_data(small_source, warehouse):
    source = small_source(entries=small_firm.ENTRIES[:6])
    args = ["--source", source, "--target", warehouse.root, "--star-only"]
    assert main(["check", *args]) == 2
    assert main(["build", *args]) == 0
    assert main(["check", *args]) == 0


@pytest.mark.parametrize(("severity", "status"), [("warn", 0), ("error", 1)])
def test_custom_check_fails_build_only_at_error_severity(
    small_source, warehouse, tmp_path, severity, status
):
    check = {
        "name": "client",
        "model": "stg_src_projects",
        "rule": ["not_null", "client_id"],
    }
    (tmp_path / "checks.json").write_text(json.dumps([{**check, "severity": severity}]))
    build_args = ["--source", small_source(), "--target", warehouse.root, "--star-only"]
    check_args = ["--severity", "off", "--checks-file", str(tmp_path / "checks.json")]
    assert main(["build", *build_args, *check_args]) == status


def test_folders_command_lists_current_export_partitions(
    small_source, warehouse, capsys
):
    assert (
        main(
            [
                "export_office_extracts",
                "--source",
                small_source(),
                "--target",
                warehouse.root,
            ]
        )
        == 0
    )
    capsys.readouterr()
    assert (
        main(["folders", "--target", warehouse.root, "--table", "office_extracts"]) == 0
    )
    partition_paths = capsys.readouterr().out.splitlines()
    assert [Path(path).name for path in partition_paths] == ["office=100", "office=200"]


def test_rejects_invalid_month(small_source, warehouse, capsys):
    path_args = ["--source", small_source(), "--target", warehouse.root]
    assert main(["load_project_month", *path_args, "--snapshot-month", "202413"]) == 2
    assert "YYYYMM" in capsys.readouterr().err
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        (["slice_work", "--by", "office"], "`office` cannot be resolved"),
        (["check_unique", "--table", "nope"], "none of the source tables"),
    ],
)
def test_unknown_column_or_table_prints_one_line_error(
    small_source, capsys, command, complaint
):
    assert main([*command, "--source", small_source()]) == 2
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_query_accepts_parameters_and_writes_output(spark, small_source, tmp_path):
    output = str(tmp_path / "result")
    args = [
        "--source",
        small_source(),
        "--months",
        "202401,202411-202502",
        "--output",
        output,
    ]
    assert main(["backfill_project_months", *args]) == 0
    assert [row.snapshot_month for row in spark.read.parquet(output).collect()] == [
        202411
    ]

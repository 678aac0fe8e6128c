"""Tests for the full build, data quality gates, and monthly partition loads."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hourmart.plans import marts, month_loads
from hourmart.plans.build import build, build_all_models, read_build_sources
from hourmart.quality.own_checks import (
    CustomCheck,
    not_null,
    relationship,
    rows_where,
    unique,
)
from hourmart.registry import QUERIES
from hourmart.sources.readers import SourceSchemaError, read_source
from hourmart.sources.schemas import STAR_SOURCES
from tests import small_firm
from tests.helpers import arrow_table, assert_same_rows

CLEAN_ENTRIES = [entry for entry in small_firm.ENTRIES if entry["entry_id"] != 7]


def get_model_statuses(outcomes) -> dict[str, str]:
    return {outcome.model.name: outcome.status for outcome in outcomes}


def failing_transform(entries):
    return entries.withColumn(
        "hours", F.expr("if(hours = 8, raise_error('stop'), hours)")
    )


def test_clean_build_passes_all_checks_and_registers_views(
    spark, small_source, warehouse
):
    sources = read_build_sources(spark, small_source(entries=CLEAN_ENTRIES))
    outcomes = build(sources, warehouse, severity="error")
    assert list(get_model_statuses(outcomes).values()) == ["passed"] * 13
    by_role = spark.sql(
        """SELECT role, month_short, sum(total_hours) FROM fct_timesheet_monthly
           JOIN dim_employee USING (employee_key) JOIN dim_date USING (report_month) GROUP BY ALL"""
    )
    assert_same_rows(
        by_role,
        [
            ("Analyst", "Oct", 8),
            ("Lead", "Oct", 6),
            ("Senior", "Nov", 24),
            ("Senior", "Oct", 25),
        ],
    )
    assert (
        spark.sql("SELECT budget_usd FROM stg_projects WHERE project_id = 2").first()[0]
        == 0
    )
    assert spark.sql("SELECT max(valid_to) FROM stg_src_employees").first()[
        0
    ] == datetime(9999, 12, 31)


def test_failed_check_skips_only_downstream_models(spark, small_source, warehouse):
    build(read_build_sources(spark, small_source(entries=CLEAN_ENTRIES)), warehouse)
    previous_fact = warehouse.read("fct_timesheet_monthly").collect()

    bad_source = small_source(entries=CLEAN_ENTRIES, versions=small_firm.VERSIONS * 2)
    statuses = get_model_statuses(
        build(read_build_sources(spark, bad_source), warehouse, severity="error")
    )
    assert {
        name: status for name, status in statuses.items() if status != "passed"
    } == {
        "stg_src_employees": "failed",
        "dim_employee": "skipped",
        "fct_timesheet_monthly": "skipped",
    }
    assert_same_rows(warehouse.read("fct_timesheet_monthly"), previous_fact)


def test_failed_build_resumes_without_rebuilding_completed_tables(
    spark, small_source, warehouse
):
    build(
        read_build_sources(spark, small_source(entries=CLEAN_ENTRIES), star_only=True),
        warehouse,
    )
    previous_fact = warehouse.read("fct_timesheet_monthly").collect()
    source = small_source()
    sources = read_build_sources(spark, source, star_only=True)

    failing_sources = {
        **sources,
        "src_timesheet_entries": failing_transform(sources["src_timesheet_entries"]),
    }
    with pytest.raises(PySparkException):
        build(failing_sources, warehouse, run_id="nightly")
    assert_same_rows(warehouse.read("fct_timesheet_monthly"), previous_fact)

    committed_dirs = warehouse.table("dim_project").folders()
    build(sources, warehouse, run_id="nightly")
    assert warehouse.table("dim_project").folders() == committed_dirs
    assert_same_rows(
        warehouse.read("fct_timesheet_monthly"), marts.publish_star_fact(spark, source)
    )


def test_star_only_build_reads_catalog_tables(spark, small_source):
    source_dir = small_source()
    spark.sql("CREATE DATABASE landed")
    for table in STAR_SOURCES:
        read_source(spark, source_dir, table).write.saveAsTable(f"landed.{table}")
    summary = build_all_models(spark, "catalog:landed", star_only=True)
    metrics = {
        row.model: (row.row_count, row.control_total) for row in summary.collect()
    }
    assert len(metrics) == 9
    assert metrics["fct_timesheet_monthly"] == (6, 6080)


def test_rejects_missing_columns_and_type_mismatches(spark, small_source, warehouse):
    source = small_source()
    projects = arrow_table("src_projects", small_firm.PROJECTS).drop_columns(
        ["status", "office_id"]
    )
    (file,) = Path(source, "src_projects.parquet").iterdir()
    pq.write_table(projects.append_column("office_id", pa.array(["x"] * 7)), file)
    with pytest.raises(
        SourceSchemaError, match="office_id should be bigint.*status .* is missing"
    ):
        build_all_models(spark, source, warehouse.root)
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize(
    "name", ["check_daily_hours", "rolling_overtime", "stream_land_entries"]
)
def test_checks_reports_and_streams_reject_invalid_source_schema(
    spark, small_source, name
):
    source = small_source()
    (file,) = Path(source, "src_timesheet_entries.parquet").iterdir()
    pq.write_table(
        pq.read_table(file).rename_columns({"is_approved": "approved"}), file
    )
    with pytest.raises(
        SourceSchemaError, match="is_approved should be boolean but is missing"
    ):
        QUERIES[name](spark, source)


def test_build_refreshes_catalog_and_quality_report_preserves_views(
    spark, small_source, warehouse
):
    def get_months(session, name: str) -> list[int]:
        return [
            row[0]
            for row in session.table(name).select("snapshot_month").distinct().collect()
        ]

    source = small_source()
    reader_session = spark.newSession()
    for month in 202410, 202411:
        build_all_models(spark, source, warehouse.root, month, database="firm")
        assert get_months(reader_session, "firm.fct_project_monthly") == [month]
    fact_table = "fct_timesheet_monthly"
    assert_same_rows(
        reader_session.table(f"firm.{fact_table}"), warehouse.read(fact_table)
    )
    QUERIES["quality_report"](spark, source)
    assert get_months(spark, "fct_project_monthly") == [202411]


def test_custom_checks_gate_build_using_per_check_severity(
    spark, small_source, warehouse
):
    employee_ref = "dim_employee", "employee_key"
    checks = [
        CustomCheck("one_per_client", "dim_project", unique("client_id"), "warn"),
        CustomCheck(
            "manager", "dim_project", relationship("project_manager_id", *employee_ref)
        ),
        CustomCheck("has_role", "fct_project_monthly", not_null("role"), "warn"),
        CustomCheck("blocked", "fct_timesheet_monthly", rows_where("true")),
    ]
    sources = read_build_sources(spark, small_source())
    outcomes = build(sources, warehouse, checks=checks)
    failures = {
        check.name: n
        for outcome in outcomes
        for check, n in outcome.own_failures.items()
    }
    assert failures == {"one_per_client": 3, "manager": 4, "has_role": 2}
    assert get_model_statuses(outcomes)["dim_project"] == "failed"
    assert not warehouse.table("fct_timesheet_monthly").exists()

    forward_ref_check = CustomCheck("early", "stg_projects", "SELECT * FROM {dim_date}")
    with pytest.raises(ValueError, match="needs dim_date"):
        build(sources, warehouse, checks=[forward_ref_check])


@pytest.mark.parametrize("month", [202413, 202400, 999999, 0, -202410, 2410, "202410"])
def test_rejects_invalid_month_before_any_write(spark, small_source, warehouse, month):
    source = small_source()
    for job in (
        build_all_models,
        marts.fct_project_monthly,
        month_loads.load_project_month,
    ):
        with pytest.raises(ValueError, match="YYYYMM"):
            job(spark, source, warehouse.root, month)
    with pytest.raises(ValueError, match="YYYYMM"):
        month_loads.backfill_project_months(
            spark, source, warehouse.root, [202410, month]
        )
    assert not Path(warehouse.root).exists()


def test_month_load_overwrites_or_clears_only_target_partition(
    spark, small_source, warehouse
):
    def load(source: str, month: int, as_of=datetime(2024, 10, 1)) -> list:
        history = month_loads.load_project_month(
            spark, source, warehouse.root, month, as_of
        )
        return sorted(history.groupBy("snapshot_month").count().collect())

    source = small_source()
    load(source, 202411)
    assert load(source, 202410) == load(source, 202410) == [(202410, 4), (202411, 1)]
    assert load(source, 202410, as_of=None) == [(202410, 3), (202411, 1)]
    assert load(small_source(entries=[]), 202410) == [(202411, 1)]


def test_failed_month_load_preserves_existing_rows(spark, small_source, warehouse):
    projects, entries, employees = marts.staged_snapshot_sources(spark, small_source())
    month_loads.load_month(warehouse, projects, entries, employees, 202410)
    existing_rows = warehouse.read(month_loads.HISTORY_TABLE).collect()
    with pytest.raises(PySparkException):
        month_loads.load_month(
            warehouse, projects, failing_transform(entries), employees, 202410
        )
    assert_same_rows(warehouse.read(month_loads.HISTORY_TABLE), existing_rows)


def test_backfill_matches_individual_monthly_snapshots(spark, messy_source):
    months = [202301, 202409, 202410, 202504]
    snapshots = [
        marts.fct_project_monthly(spark, messy_source, None, month) for month in months
    ]
    assert_same_rows(
        month_loads.backfill_project_months(spark, messy_source, None, months),
        [row for snapshot in snapshots for row in snapshot.collect()],
    )


def test_backfill_clears_empty_months_and_preserves_others(
    spark, small_source, warehouse
):
    month_loads.backfill_project_months(
        spark, small_source(), warehouse.root, [202410, 202411]
    )
    history = month_loads.backfill_project_months(
        spark, small_source(entries=[]), warehouse.root, [202409, 202410]
    )
    assert [row.snapshot_month for row in history.collect()] == [202411]

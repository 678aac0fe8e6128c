"""Report tests beyond SQL parity: estimates, file exports and reading the published star schema."""

import csv
import inspect
from pathlib import Path

import pytest

from hourmart.plans.build import build_all_models
from hourmart.registry import QUERIES
from hourmart.reports import queries, workforce
from tests import small_firm
from tests.helpers import create_duckdb_connection

STAR_REPORTS = [
    name
    for name, query in QUERIES.items()
    if "star" in inspect.signature(query).parameters
]


@pytest.fixture(scope="module")
def published(spark, messy_source, tmp_path_factory) -> str:
    target = str(tmp_path_factory.mktemp("star"))
    build_all_models(spark, messy_source, target, star_only=True)
    return target


def test_export_writes_standard_csv_and_removes_stale_office_partitions(
    spark, small_source, warehouse
):
    def read_extracts() -> dict[str, list[dict]]:
        rows_by_office = {}
        for folder in map(Path, warehouse.table("office_extracts").folders()):
            (csv_path,) = folder.glob("*.csv")
            with csv_path.open(encoding="utf-8", newline="") as csv_file:
                rows_by_office[folder.name.partition("=")[2]] = list(
                    csv.DictReader(csv_file)
                )
        return rows_by_office

    queries.export_office_extracts(spark, small_source(), warehouse.root)
    assert read_extracts().keys() == {"100", "200"}

    # Synthetic project name that exercises CSV encoding, escaping and whitespace handling.
    name = ' Ünï, "phase"\r\n2\\ '
    projects = [{**small_firm.PROJECTS[2], "office_id": None, "project_name": name}]
    queries.export_office_extracts(
        spark, small_source(src_projects=projects), warehouse.root
    )
    ((row,),) = read_extracts().values()
    assert (row["project_name"], row["report_month"], row["total_hours"]) == (
        name,
        "2024-10-01",
        "4.25",
    )


@pytest.mark.parametrize("source_name", ["messy_source", "sample_source"])
def test_approx_distinct_staff_is_within_tolerance(spark, request, source_name):
    source = request.getfixturevalue(source_name)
    with create_duckdb_connection(source) as db:
        exact = db.sql(
            """SELECT DISTINCT office_id, date_trunc('month', entry_date)::DATE AS month,
                   count(DISTINCT employee_id) OVER (PARTITION BY office_id, month),
                   count(DISTINCT employee_id) OVER (
                       PARTITION BY office_id ORDER BY month RANGE INTERVAL 11 MONTH PRECEDING)
               FROM src_timesheet_entries JOIN src_projects USING (project_id)
               WHERE is_approved AND employee_id IS NOT NULL AND entry_date IS NOT NULL"""
        ).fetchall()
    estimated = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_staff(spark, source).collect()
    }
    assert estimated == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    }


def test_staff_sketch_stays_compact_and_accurate_at_high_cardinality(spark):
    entries_df = spark.range(300_000).selectExpr(
        "1L AS project_id",
        "id % 200000 AS employee_id",
        "make_date(2024, 1 + int(id / 150000), 1) AS entry_date",
    )
    sketches_df = workforce.staff_sketches(
        entries_df, spark.sql("SELECT 1L AS project_id, 5L AS office_id")
    )
    assert all(len(row.staff) < 20_000 for row in sketches_df.collect())
    estimates = [
        row[2:] for row in sorted(workforce.distinct_staff(sketches_df).collect())
    ]
    assert estimates == [
        pytest.approx(counts, rel=0.05)
        for counts in [(150_000, 150_000), (150_000, 200_000)]
    ]


@pytest.mark.parametrize("source_name", ["messy_source", "sample_source"])
def test_approx_rate_quantiles_are_observed_rates_within_rank_error(
    spark, request, source_name
):
    source = request.getfixturevalue(source_name)
    with create_duckdb_connection(source) as db:
        groups = db.sql("""SELECT role, year(entry_date), list(hourly_rate_usd::DOUBLE)
               FROM src_timesheet_entries JOIN src_employees USING (employee_id)
               WHERE is_approved AND is_billable AND hourly_rate_usd IS NOT NULL
                   AND valid_from::DATE <= entry_date AND (entry_date >= valid_to::DATE) IS NOT TRUE
               GROUP BY ALL""").fetchall()
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_rate_quantiles(spark, source).collect()
    }
    assert len(actual) == len(groups)
    for role, year, rates in groups:
        rate_count, *estimates = actual[role, year]
        assert rate_count == len(rates) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert estimate in rates
            assert (
                sum(rate < estimate for rate in rates)
                <= (quantile + 0.01) * rate_count + 1
            )
            assert (
                sum(rate <= estimate for rate in rates)
                >= (quantile - 0.01) * rate_count - 1
            )

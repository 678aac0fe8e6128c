"""Tests comparing the fact and dimension tables with hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from hourmart.operators import complete_fact, dimensions
from hourmart.plans import marts, steps
from hourmart.reports import queries as reports
from tests import small_firm
from tests.helpers import assert_same_rows

OCTOBER = date(2024, 10, 1)
NOVEMBER = date(2024, 11, 1)


def test_snapshot(spark, small_source):
    assert_same_rows(
        marts.fct_project_monthly(spark, small_source()),
        [
            (202410, 1, 1, 10, 100, "Eng", "Senior", 28, 2, 3330, 10000),
            (202410, 1, 9, 10, 100, None, None, 1, 0, 70, 10000),
            (202410, 2, 2, 10, None, None, None, 5, 0, 400, 0),
            (202410, 3, 1, 20, 100, "Eng", "Senior", 4.25, 0, None, 8.333333),
        ],
    )


def test_snapshot_table_is_overwritten_on_each_build(spark, small_source, warehouse):
    source = small_source()
    marts.fct_project_monthly(spark, source, warehouse.root)
    november = marts.fct_project_monthly(spark, source, warehouse.root, 202411)
    assert_same_rows(
        november, [(202411, 1, 1, 10, 100, "Eng", "Senior", 24, 0, 2400, 10000)]
    )


def test_star_fact(spark, small_source):
    assert_same_rows(
        marts.fct_timesheet_monthly(spark, small_source()),
        [
            (1, 11, OCTOBER, 10, 100, 8, 0, 8, 800),
            (1, 12, OCTOBER, 10, 100, 20, 2, 25, 2400),
            (1, 12, NOVEMBER, 10, 100, 24, 0, 24, 2400),
            (3, 12, OCTOBER, 20, 100, 4.25, 0, 4.25, None),
            (4, 21, OCTOBER, None, 200, 6, 0, 6, 480),
            (5, 21, OCTOBER, 30, 200, None, 0, None, None),
        ],
    )


def test_star_fact_is_partitioned_by_month_with_exact_decimals(
    spark, small_source, warehouse
):
    published_df = marts.publish_star_fact(spark, small_source(), warehouse.root)
    assert published_df.groupBy().sum("total_hours").first()[0] == Decimal("67.25")
    assert dict(published_df.dtypes)["revenue_usd"] == "decimal(24,4)"
    partition_paths = warehouse.table("fct_timesheet_monthly").folders()
    assert [path.rpartition("=")[2] for path in partition_paths] == [
        "2024-10-01",
        "2024-11-01",
    ]


def test_entries_join_to_every_overlapping_employee_version(spark, small_source):
    versions = [
        {**small_firm.VERSIONS[0], "valid_to": "2024-10-16"},
        *small_firm.VERSIONS[1:],
    ]
    joined_df = steps.attach_employee_version(spark, small_source(versions=versions))
    assert_same_rows(
        joined_df.filter("entry_date = '2024-10-15'").select(
            "entry_id", "employee_key"
        ),
        [(2, 11), (2, 12), (7, 11), (7, 12)],
    )


def test_active_project_lookback_from_snapshot_month_and_as_of_time(
    spark, small_source
):
    source = small_source()

    def get_ids(projects) -> list[int]:
        return sorted(row.project_id for row in projects.collect())

    assert get_ids(steps.active_projects(spark, source, 202410)) == [1, 2, 3, 7]
    assert get_ids(
        steps.active_projects_as_of(spark, source, datetime(2024, 10, 1))
    ) == [1, 2, 3, 7]
    assert get_ids(
        steps.active_projects_as_of(spark, source, datetime(2024, 10, 1, 12))
    ) == [1, 2, 7]
    assert get_ids(steps.active_projects_as_of(spark, source, None)) == [1, 2]


def test_stub_dimensions(spark, small_source):
    source = small_source()
    assert_same_rows(
        marts.dim_client(spark, source), [(key, key, None) for key in (10, 20, 30)]
    )
    assert_same_rows(
        marts.dim_office(spark, source), [(key, key, None) for key in (100, 200)]
    )


def test_date_dimension(spark):
    months = sorted(dimensions.dim_date(spark).collect())
    may, last = date(2020, 5, 1), date(2030, 12, 1)
    assert len(months) == 132
    assert months[4] == (
        may,
        may,
        2020,
        5,
        "May      ",
        "May",
        2,
        "Q2",
        202005,
        "2020-05",
    )
    assert months[-1] == (
        last,
        last,
        2030,
        12,
        "December ",
        "Dec",
        4,
        "Q4",
        203012,
        "2030-12",
    )
    assert dimensions.month_spine(spark, NOVEMBER, OCTOBER).count() == 0


def test_slicing_by_manager_does_not_fan_out_across_versions(spark, small_source):
    assert_same_rows(
        reports.slice_work(spark, small_source(), ["project_manager_id", "role"]),
        [
            (1, "Analyst", 8, 0, 8, 800),
            (1, "Senior", 44, 2, 49, 4800),
            (2, "Senior", 4.25, 0, 4.25, 0),
            (2, "Lead", 6, 0, 6, 480),
            (None, "Lead", 0, 0, 0, 0),
        ],
    )


def test_complete_fact_keeps_unknown_members_and_quarantines_invalid_entries(
    spark, small_source, warehouse
):
    bad_entry = {
        **small_firm.ENTRIES[0],
        "entry_id": 13,
        "project_id": None,
        "entry_date": None,
    }
    source = small_source(
        entries=[*small_firm.ENTRIES, small_firm.ENTRIES[7], bad_entry, bad_entry]
    )
    fact = marts.fact_with_unknown_members(spark, source, warehouse.root)
    assert_same_rows(
        fact.filter("employee_key IS NULL OR project_key = 99"),
        [
            (1, 9, None, OCTOBER, 10, 100, 1, 1, 1, 70),
            (2, 2, None, OCTOBER, 10, None, 1, 5, 5, 400),
            (99, 2, 21, OCTOBER, None, None, 1, 1, 1, 80),
        ],
    )
    assert_same_rows(
        warehouse.read("unplaceable_entries").select("entry_id", "reason"),
        [(13, "missing project_id, missing entry_date")],
    )


def test_complete_fact_is_not_published_when_reconciliation_fails(
    spark, small_source, warehouse, monkeypatch
):
    original_fn = complete_fact.complete_fact
    monkeypatch.setattr(
        complete_fact,
        "complete_fact",
        lambda *tables: original_fn(*tables).filter("project_key != 99"),
    )
    with pytest.raises(marts.UnbalancedLoadError, match="-1 entries"):
        marts.fact_with_unknown_members(spark, small_source(), warehouse.root)
    assert not warehouse.table("fct_timesheet_complete").exists()
    assert not warehouse.table("unplaceable_entries").exists()

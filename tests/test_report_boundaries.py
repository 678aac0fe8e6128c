"""Test budget, client, office and role reports against manually calculated results."""

from datetime import date

import pytest

from tests.helpers import make_approved_entries, assert_same_rows, make_records

JAN, FEB, MAR, APR, MAY = (date(2024, month, 1) for month in range(1, 6))

PROJECT_COLUMNS = "project_id client_id office_id project_manager_id"
PROJECTS = make_records(
    PROJECT_COLUMNS, (1, 10, 100, 1), (2, 20, 100, 1), (3, 30, 200, 9), (4, *[None] * 3)
)
VERSIONS = make_records(
    "employee_version_id employee_id full_name role valid_from valid_to",
    (11, 1, "A. Old", "Analyst", "2019-01-01 00:00", "2024-05-15 14:00"),
    (12, 1, "A. New", "Senior", "2024-05-15 14:00", None),
)


def make_billable_entries(*rows: tuple) -> list[dict]:
    return make_approved_entries("project_id entry_date hours hourly_rate_usd", *rows)


ENTRIES_AROUND_PROMOTION = make_billable_entries(
    (1, "2024-05-14", 2, 100), (1, "2024-05-15", 3, 120)
)


@pytest.fixture
def report(run):
    """Return a function that runs a report on the entries of one employee promoted in May 2024."""

    def run_report(name: str, entries: list[dict], **overrides):
        tables = {"src_projects": PROJECTS, "src_employees": VERSIONS} | overrides
        return run(name, src_timesheet_entries=entries, **tables)

    return run_report


def test_allocation_variance_uses_latest_allocation_even_with_null_amount(report):
    allocations = make_records(
        "allocation_id project_id budget_month allocated_usd",
        (1, 1, "2024-01-01", 500),
        (2, 1, "2024-01-20", None),
        (3, 1, "2024-02-01", 300),
        (4, None, "2024-02-01", 1),
    )
    entries = make_billable_entries(
        (1, "2024-01-31", 2, 100), (99, MAR, 1, 50), (1, None, 1, 1)
    )
    assert_same_rows(
        report("allocation_variance", entries, src_budget_allocations=allocations),
        [(1, JAN, None, 200, 200), (1, FEB, 300, 0, -300), (99, MAR, None, 50, 50)],
    )


def test_budget_burn_flags_only_first_overrun(report):
    projects = make_records("project_id budget_usd", (1, 100), (1, 100), (2, None))
    entries = make_billable_entries(
        (1, JAN, 10, 10),
        (1, FEB, 1, 10),
        (1, MAR, -2, 10),
        (1, APR, 3, 10),
        (2, JAN, 1, 10),
    )
    assert_same_rows(
        report("project_budget_burn", entries, src_projects=projects),
        [
            (1, JAN, 100, 100, 0, 1, False),
            (1, FEB, 10, 110, -10, 1.1, True),
            (1, MAR, -20, 90, 10, 0.9, False),
            (1, APR, 30, 120, -20, 1.2, False),
            (2, JAN, 10, 10, -10, None, False),
        ],
    )


def test_snapshot_variance_counts_budget_once_with_multiple_employees(run):
    projects = make_records(
        "projectid budgetusd status closeddate",
        (1, 1200, "Active", None),
        (2, 100, "Closed", "2024-02-01"),
        (3, 100, "Closed", "2024-01-31"),
    )
    entries = make_records(
        "projectid employeeid entrydate hours hourlyrate isapproved",
        *[
            (project, employee, MAY, 1, 50, 1)
            for project in (1, 2, 3)
            for employee in (1, 2)
        ],
    )
    assert_same_rows(
        run("snapshot_budget_variance", projects=projects, timesheet_entries=entries),
        [(202405, None, 2, 1, 200, 108.333333, 91.666667)],
    )


def test_project_is_dormant_after_more_than_90_inactive_days(report):
    projects = make_records(
        "project_id status start_date planned_end_date actual_end_date",
        (1, "Active", JAN, "2025-06-20", None),
        (2, "Active", JAN, "2025-12-31", None),
        (3, "Closed", JAN, "2024-03-10", "2024-03-01"),
        (4, "Active", None, None, None),
    )
    entries = make_billable_entries(
        (1, "2025-04-01", 1, 1), (2, "2025-03-31", 2, 1), (2, "2025-07-01", 4, 1)
    )
    assert_same_rows(
        report("project_lifecycle_summary", entries, src_projects=projects),
        [
            (1, date(2025, 4, 1), date(2025, 4, 1), 1, 1, 10, False),
            (2, date(2025, 3, 31), date(2025, 3, 31), 1, 2, 0, True),
            (3, None, None, 0, 0, -9, False),
            (4, None, None, 0, 0, None, False),
        ],
    )


def test_backlog_excludes_entry_from_its_approval_date(report):
    entries = make_approved_entries(
        "hours created_at approved_at is_approved",
        (1, "2022-12-01 09:00", "2023-01-02 23:59", True),
        (2, "2024-01-01 09:00", "2024-01-01 17:00", True),
        (4, "2024-01-05 09:00", "2024-01-01 17:00", True),
        (8, "2024-01-01 09:00", None, True),
        (16, "2025-06-29 23:59", "2025-06-30 08:00", None),
    )
    backlog = report("approval_backlog_daily", entries * 2).collect()
    assert len(backlog) == 3 * 912
    assert_same_rows(
        [row for row in backlog if row.waiting_entries or row.waiting_hours],
        [
            (100, date(2023, 1, 1), 1, 1),
            (100, date(2025, 6, 29), 1, 16),
            (100, date(2025, 6, 30), 1, 16),
        ],
    )


def test_revenue_development_measures_lag_in_calendar_months(report):
    entries = make_approved_entries(
        "entry_date approved_at hours hourly_rate_usd",
        ("2024-01-31", "2023-12-31 09:00", 1, 10),
        ("2024-01-31", "2024-02-01 00:00", 3, 10),
        ("2024-01-31", None, 5, 10),
        ("2024-02-01", "2025-02-01 00:00", 1, None),
    )
    assert_same_rows(
        report("revenue_development", entries),
        [(JAN, 0, 10, 10, 0.25), (JAN, 1, 30, 40, 1), (FEB, 12, 0, 0, None)],
    )


def test_cohort_retention_includes_clients_without_revenue(report):
    entries = make_billable_entries(
        (1, JAN, 1, 10), (2, MAR, None, 10), (1, "2024-07-01", 2, 10), (4, JAN, 9, 9)
    )
    assert_same_rows(
        report("client_cohort_retention", entries),
        [(JAN, 0, 2, 1, 10), (JAN, 2, 1, 0.5, 20)],
    )


def test_client_concentration_breaks_ties_by_id_and_excludes_negative_revenue(report):
    entries = make_billable_entries(
        (2, JAN, 1, 30), (1, FEB, 3, 10), (3, JAN, -1, 10), (4, JAN, 9, 99)
    )
    assert_same_rows(
        report("client_concentration", entries),
        [(2024, 10, 30, 1, 0.5, 0.5), (2024, 20, 30, 2, 0.5, 1)],
    )


def test_revenue_trend_fills_gaps_and_computes_trailing_12_month_total(report):
    entries = make_billable_entries(
        (1, "2019-12-31", 9, 10), (1, "2023-01-31", 1, 10), (1, JAN, 2, 10)
    )
    assert_same_rows(
        report("client_revenue_trend", entries),
        [
            (10, date(2023, 1, 1), 10, None, None, 10),
            (10, date(2023, 2, 1), 0, 10, None, 10),
            *[(10, date(2023, month, 1), 0, 0, None, 10) for month in range(3, 13)],
            (10, JAN, 20, 0, 10, 20),
        ],
    )


def test_cube_distinguishes_null_values_from_rolled_up_columns(report):
    cube = report(
        "dashboard_cube", make_billable_entries((1, JAN, 1, 10), (4, JAN, 2, 10))
    ).collect()
    assert len(cube) == 14 * 2 + 2
    assert_same_rows(
        [row for row in cube if row.rolled_up in (7, 14, 15)],
        [
            (7, 10, None, None, None, 1, 0, 1, 10),
            (7, None, None, None, None, 2, 0, 2, 20),
            (14, None, None, None, JAN, 3, 0, 3, 30),
            (15, None, None, None, None, 3, 0, 3, 30),
        ],
    )


def test_unknown_and_missing_clients_are_grouped_under_null_industry(report):
    revenue_df = report(
        "industry_revenue_by_quarter",
        make_billable_entries(
            (1, "2024-03-31", 1, 10), (1, APR, 2, 10), (3, JAN, 3, 10), (4, MAY, 4, 10)
        ),
        src_clients=make_records("client_id industry", (10, "Law")),
        src_offices=make_records("office_id region_name", (100, "North")),
    )
    assert_same_rows(
        revenue_df,
        [
            ("Law", "North", 2024, 10, 20, 0, 0, 30),
            (None, None, 2024, 30, 40, 0, 0, 70),
        ],
    )


def test_office_qtd_and_ytd_totals_reset_at_period_start(report):
    entries = make_billable_entries(
        (1, "2023-12-31", 9, 10), (1, FEB, 1, 10), (2, APR, 2, 10), (4, FEB, 5, 10)
    )
    calendar = report("office_calendar_report", entries).collect()
    assert len(calendar) == 2 * 132
    assert_same_rows(
        [
            row
            for row in calendar
            if row.office_id == 100 and JAN <= row.report_month <= APR
        ],
        [
            (100, JAN, 0, 0, 0, 0, 0),
            (100, FEB, 1, 1, 10, 10, 10),
            (100, MAR, 0, 0, 0, 10, 10),
            (100, APR, 2, 2, 20, 20, 30),
        ],
    )


def test_top_project_revenue_share_is_relative_to_all_projects(report):
    projects = make_records("project_id", *[(n,) for n in range(1, 8)])
    entries = make_billable_entries(
        *[(n, MAY, 1, 10) for n in range(1, 7)], (7, MAY, 4, 10)
    )
    assert_same_rows(
        report("top_projects_per_office", entries, src_projects=projects),
        [
            (None, APR, 1, 7, 40, 0.4),
            *[(None, APR, n + 1, n, 10, 0.1) for n in range(1, 5)],
        ],
    )


def test_manager_portfolio_does_not_fan_out_on_employee_versions(report):
    entries = make_billable_entries(
        (1, JAN, 1, 10), (2, "2024-12-31", 2, 10), (3, JAN, 4, 10), (4, JAN, 8, 10)
    )
    assert_same_rows(
        report("manager_portfolio", entries),
        [
            (1, 2024, "A. New", 2, 2, 1, 3, 3, 30),
            (9, 2024, None, 1, 1, 1, 4, 4, 40),
            (None, 2024, None, 1, 0, 1, 8, 8, 80),
        ],
    )


def test_employee_promoted_mid_month_counts_under_both_roles(report):
    assert_same_rows(
        report("slice_role_team", ENTRIES_AROUND_PROMOTION),
        [
            (MAY, None, "Analyst", None, 1, 2, 2, 200, 100),
            (MAY, None, "Senior", None, 1, 3, 3, 360, 120),
        ],
    )


def test_hours_before_promotion_are_reattributed_to_latest_role(report):
    assert_same_rows(
        report("role_attribution_shift", ENTRIES_AROUND_PROMOTION),
        [("Analyst", "Senior", 1, 2, 2, 200), ("Senior", "Senior", 1, 3, 3, 360)],
    )


def test_volume_effect_rounds_half_cent_away_from_zero(report):
    entries = make_billable_entries(
        (1, "2023-07-01", 1, 10), (1, JAN, 1, 10), (1, FEB, 1, 10.01), (1, APR, 1, 12)
    )
    assert_same_rows(
        report("rate_volume_variance", entries),
        [
            ("Analyst", date(2023, 7, 1), 1, 10, None, None, None),
            ("Analyst", JAN, 2, 20.01, None, None, None),
            ("Analyst", APR, 1, 12, -8.01, -10.01, 2),
        ],
    )


def test_role_transitions_ignore_roles_superseded_on_same_day(run):
    versions = make_records(
        "employee_version_id employee_id role valid_from",
        (1, 1, "Analyst", "2024-01-01 23:00"),
        (2, 1, "Analyst", "2024-01-05 00:00"),
        (3, 1, "Senior", "2024-01-11 10:00"),
        (4, 1, "Partner", "2024-01-11 09:00"),
        (5, 1, None, "2024-01-12 00:00"),
        (6, 1, "Analyst", "2024-01-13 00:00"),
        (7, 1, "Senior", "2024-01-18 00:00"),
    )
    assert_same_rows(
        run("role_transitions", src_employees=versions * 2),
        [("Analyst", "Senior", 2, 1, 7.5), ("Senior", "Analyst", 1, 1, 2)],
    )

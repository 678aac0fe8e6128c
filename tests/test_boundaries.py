"""Test boundary conditions of reports and checks against hand-calculated expected rows."""

from datetime import date, datetime, timedelta

from hourmart.registry import QUERIES
from tests.helpers import make_approved_entries, assert_same_rows, make_records


def test_budget_by_duration_counts_whole_months(run):
    projects = make_records(
        "project_id budget_usd start_date planned_end_date",
        (1, 1200, "2024-01-15", "2024-04-15"),
        (1, 1200, "2024-01-15", "2024-04-15"),
        (2, 1200, "2024-01-15", "2024-04-14"),
        (3, 1200, "2024-01-31", "2024-02-29"),
        (4, 1200, "2024-01-30", "2024-02-29"),
        (5, 1200, "2024-03-15", "2024-02-10"),
        (6, 100, None, "2024-02-10"),
        (7, None, "2024-01-01", "2025-01-01"),
    )
    assert_same_rows(
        run("budget_by_duration", src_projects=projects),
        [
            (1, 1200, 3, 400, 100),
            (2, 1200, 2, 600, 100),
            (3, 1200, 1, 1200, 100),
            (4, 1200, 0, None, 100),
            (5, 1200, -2, -600, 100),
            (6, 100, None, None, 8.333333),
            (7, 0, 12, 0, 0),
        ],
    )


def test_budget_proration_has_no_rounding_loss_and_clips_to_calendar_range(run):
    projects = make_records(
        "project_id budget_usd start_date planned_end_date",
        (1, 100, "2024-01-31", "2024-03-01"),
        (2, -0.01, "2024-01-31", "2024-02-01"),
        (3, 90, "2019-12-30", "2020-01-01"),
        (4, None, "2024-05-05", "2024-05-05"),
        (5, 100, "2024-05-05", "2024-05-04"),
    )
    assert_same_rows(
        run("spread_budget_over_months", src_projects=projects),
        [
            (1, date(2024, 1, 1), 1, 3.23),
            (1, date(2024, 2, 1), 29, 93.54),
            (1, date(2024, 3, 1), 1, 3.23),
            (2, date(2024, 1, 1), 1, -0.01),
            (2, date(2024, 2, 1), 1, 0),
            (3, date(2020, 1, 1), 1, 30),
            (4, date(2024, 5, 1), 1, 0),
        ],
    )


def test_version_ranges_are_checked_against_max_preceding_end_date(run):
    versions = make_records(
        "employee_version_id employee_id valid_from valid_to",
        (1, 1, "2024-01-01", "2024-01-20"),
        (2, 1, "2024-01-05", "2024-01-08"),
        (3, 1, "2024-01-20 15:00", "2024-01-25"),
        (4, 1, "2024-01-26 09:00", "2024-01-26 08:00"),
        (5, 1, "2024-01-27", None),
        (6, 1, "2024-03-02", "2024-03-01"),
        (7, 1, None, None),
        (8, None, None, None),
    )
    assert_same_rows(
        run("check_version_ranges", src_employees=versions * 2),
        [
            (2, 1, "overlap", date(2024, 1, 5), 3),
            (5, 1, "gap", date(2024, 1, 25), 2),
            (6, 1, "inverted", None, None),
            (7, 1, "no_start", None, None),
        ],
    )


def test_repaired_history_merges_equal_versions_and_closes_gaps(run):
    versions = make_records(
        "employee_version_id employee_id role valid_from valid_to",
        (1, 1, "Lead", "2024-01-01", "2024-01-05"),
        (3, 1, "Typo", "2024-02-01 08:00", None),
        (2, 1, "Lead", "2024-02-01 09:00", "2024-02-10"),
        (4, 1, "Typo", "2024-03-01", None),
        (5, 1, "lead", "2024-03-01", "2024-02-20"),
        (6, 2, None, "2024-01-01", "2024-01-02"),
        (7, 2, None, "2024-06-01", None),
    )
    assert_same_rows(
        run("repair_employee_history", src_employees=versions).drop(
            "department", "team_code"
        ),
        [
            (1, 1, "Lead", date(2024, 1, 1), date(2024, 3, 1), 2),
            (5, 1, "lead", date(2024, 3, 1), date(2024, 3, 1), 1),
            (6, 2, None, date(2024, 1, 1), None, 2),
        ],
    )


def test_headcount_handles_month_end_transfer_and_termination(run):
    versions = make_records(
        "employee_version_id employee_id department valid_from valid_to termination_date",
        (1, 1, "Eng", "2022-06-01", "2023-02-28 17:00", None),
        (2, 1, None, "2023-02-28 17:00", None, "2023-03-31"),
    )
    assert_same_rows(
        run("monthly_headcount", src_employees=versions * 2),
        [
            (date(2023, 1, 31), "Eng", 1, 0, 0),
            (date(2023, 2, 28), "Eng", 0, 0, 1),
            (date(2023, 2, 28), None, 1, 1, 0),
            (date(2023, 3, 31), None, 1, 0, 0),
            (date(2023, 4, 30), None, 0, 0, 1),
        ],
    )


def test_approval_lag_ignores_dst_transitions_and_negative_lags(run):
    created_at = datetime(2024, 3, 9, 12)
    timestamps = [
        (created_at, created_at + timedelta(hours=hours))
        for hours in (0, 0.5, 168, 169.5, -1)
    ]
    entries = make_approved_entries(
        "created_at approved_at", *timestamps, (created_at, None)
    )
    projects = [{"project_id": 1}]
    result_df = run(
        "approval_lag", src_timesheet_entries=entries * 2, src_projects=projects
    )
    assert_same_rows(result_df, [(None, 4, 84.5, 0.5, 169.5, 1)])


def test_rates_exactly_at_thresholds_are_not_outliers(run):
    rates = [("2024-05-01", rate) for rate in (29.99, 30, 80, 100, 270, 270.01)]
    entries = make_approved_entries(
        "entry_date hourly_rate_usd", *rates, ("2025-01-01", 5000)
    )
    assert_same_rows(
        run("rate_outliers", src_timesheet_entries=entries + entries[:1] * 5),
        [(0, 1, 29.99, 90), (5, 1, 270.01, 90)],
    )


def test_staffing_stints_split_only_on_gaps_over_14_days(run):
    daily_hours = ("2024-01-20", 1), ("2024-02-03", 2), ("2024-02-18", None)
    entries = make_approved_entries("entry_date hours", *daily_hours)
    assert_same_rows(
        run("staffing_stints", src_timesheet_entries=entries * 2),
        [
            (1, 1, date(2024, 1, 20), date(2024, 2, 3), 2, 6),
            (1, 1, date(2024, 2, 18), date(2024, 2, 18), 1, 0),
        ],
    )


def test_star_schema_aggregates_by_quarter_and_client_name(spark, small_source):
    clients = make_records("client_id client_name", (10, "Same"), (20, "Same"))
    group_cols = "year", "quarter_name", "client_name"
    result_df = QUERIES["slice_named_dimensions"](
        spark, small_source(src_clients=clients), by=group_cols
    )
    assert_same_rows(
        result_df.select(*group_cols, "total_hours"),
        [(2024, "Q4", "Same", 61.25), (2024, "Q4", None, 6)],
    )

"""Test source checks, audits and reconciliations against hand-calculated expected rows."""

from datetime import date

from tests import small_firm
from tests.helpers import make_approved_entries, assert_same_rows, make_records
from tests.small_firm import ENTRIES, PROJECTS, VERSIONS, make_change_record

MAY = date(2024, 5, 1)
OCTOBER = date(2024, 10, 1)
NOVEMBER = date(2024, 11, 1)


def test_unique_key_check_ignores_unapproved_duplicates(run):
    duplicates_df = run(
        "check_unique_keys",
        src_projects=make_records("project_id", (1,), (1,), (1,), (2,)),
        src_employees=make_records(
            "employee_version_id employee_id", (5, 1), (5, 1), (6, 1)
        ),
        src_timesheet_entries=make_approved_entries(
            "is_approved", (True,), (False,), (None,)
        )
        * 2,
    )
    assert_same_rows(
        duplicates_df,
        [
            ("src_projects", 1, 3),
            ("src_employees", 5, 2),
            ("src_timesheet_entries", 0, 2),
        ],
    )


def test_missing_required_values_are_reported_per_row_and_column(run):
    missing_df = run(
        "check_required_values",
        timesheet_entries=make_records(
            "projectid employeeid hours isapproved", (1, None, 2, 0)
        )
        * 2,
        src_timesheet_entries=make_approved_entries(
            "project_id entry_date is_approved", (None, None, True), (None, None, False)
        ),
        src_employees=make_records("employee_version_id employee_id", (7, 3)),
    )
    assert_same_rows(
        missing_df,
        [
            *[("timesheet_entries", "employeeid", None, 1, None, None, 2)] * 2,
            ("src_timesheet_entries", "project_id", 0, None, 1, None, None),
            ("src_timesheet_entries", "entry_date", 0, None, 1, None, None),
            ("src_employees", "valid_from", 7, None, 3, None, None),
        ],
    )


def test_detects_orphans_despite_null_parent_key(run):
    orphans_df = run(
        "check_source_relationships",
        timesheet_entries=make_records("projectid employeeid", (1, 8), (2, None)),
        projects=make_records("projectid", (1,)),
        src_timesheet_entries=make_approved_entries(
            "employee_id is_approved", (9, True), (9, False), (1, True)
        ),
        src_employees=make_records(
            "employee_version_id employee_id", (1, None), (2, 1), (3, 1)
        ),
        src_projects=make_records(
            "project_id project_manager_id client_id office_id", (1, 4, 5, 6)
        )
        * 2,
        src_offices=make_records("office_id", (6,)),
    )
    assert_same_rows(
        orphans_df,
        [
            ("timesheet_entries", "projectid", 2, 1),
            ("timesheet_entries", "employeeid", 8, 1),
            ("src_timesheet_entries", "employee_id", 9, 2),
            ("src_projects", "project_manager_id", 4, 2),
            ("src_projects", "client_id", 5, 2),
        ],
    )


def test_lifecycle_start_and_end_dates_are_inclusive(run):
    days = ["01-31", "02-01", "03-01", "03-31", "04-30", "05-01"]
    violations_df = run(
        "check_entry_lifecycle",
        src_projects=make_records(
            "project_id start_date actual_end_date", (1, "2024-03-01", "2024-03-31")
        ),
        src_employees=make_records(
            "employee_version_id employee_id hire_date termination_date",
            (1, 1, "2024-02-01", "2024-02-10"),
            (2, 1, "2024-03-15", "2024-04-30"),
            (3, 1, None, None),
        ),
        src_timesheet_entries=make_approved_entries(
            "entry_date", *[(f"2024-{day}",) for day in days], (None,)
        ),
    )
    assert_same_rows(
        violations_df,
        [
            (0, 1, 1, date(2024, 1, 31), True, False, True, False),
            (1, 1, 1, date(2024, 2, 1), True, False, False, False),
            (4, 1, 1, date(2024, 4, 30), False, True, False, False),
            (5, 1, 1, MAY, False, True, False, True),
        ],
    )


def test_duplicate_project_violates_fact_grain_but_duplicate_version_does_not(run):
    tables = small_firm.tables(projects=[*PROJECTS, PROJECTS[3]], versions=VERSIONS * 2)
    assert_same_rows(run("check_fact_grain", **tables), [(4, 21, OCTOBER, 2)])


def test_miscounted_entries_multiply_duplicates_by_join_fanout(run):
    tables = small_firm.tables(
        projects=[*PROJECTS, PROJECTS[3]], entries=[*ENTRIES, ENTRIES[8]]
    )
    assert_same_rows(
        run("miscounted_entries", **tables),
        [
            (8, 5, 1, 0, 1, 0),
            (9, 6, 2, 1, 2, 4),
            (11, 1, 1, 1, 0, 0),
            (12, 1, 1, 0, 1, 0),
        ],
    )


def test_double_submissions_match_on_nulls_and_ignore_redeliveries(run):
    entries = make_approved_entries(
        "hours hourly_rate_usd is_approved",
        (2, 50, False),
        *[(2, 50, True)] * 3,
        *[(None, 50, True)] * 2,
        (2, 50.01, True),
    )
    assert_same_rows(
        run("double_submitted_entries", src_timesheet_entries=entries * 2),
        [(2, 1, 3, 100), (3, 1, 3, 100), (5, 4, 2, 0)],
    )


def test_unpriced_revenue_uses_latest_rate_as_of_entry_date(run):
    entries = make_approved_entries(
        "entry_date hours hourly_rate_usd is_billable",
        ("2023-12-30", 1, None, True),
        ("2023-12-31", 2, None, True),
        ("2023-12-31", 1, 80, True),
        ("2023-12-31", 1, 90, True),
        ("2024-02-01", 1, 500, False),
        ("2024-06-01", None, None, True),
        ("2024-06-02", 1, 70, True),
    )
    assert_same_rows(
        run("unpriced_revenue", src_timesheet_entries=entries * 2),
        [(0, None, None, None), (1, 3, 90, 180), (5, 3, 90, None)],
    )


def test_source_diff_counts_operational_rows_and_distinct_landing_ids(run):
    operational_entries = make_records(
        "projectid employeeid entrydate hours isbillable isapproved",
        *[(1, 1, MAY, 1, 1, 1)] * 2,
        (1, 1, MAY, 2, 7, 1),
        (1, 1, MAY, 3, 0, 1),
    )
    landing_entries = (
        make_approved_entries("hours is_billable", (1, True), (2, None), (3.01, False))
        * 2
    )
    assert_same_rows(
        run(
            "diff_entry_sources",
            timesheet_entries=operational_entries,
            src_timesheet_entries=landing_entries,
        ),
        [
            (1, 1, MAY, 1, None, True, True, 2, 1),
            (1, 1, MAY, 3, None, False, True, 1, 0),
            (1, 1, MAY, 3.01, None, False, True, 0, 1),
        ],
    )


def test_change_feed_applies_latest_change_and_restates_old_and_new_months(run):
    changes = [
        make_change_record(2, "update", 1, entry_date="2024-11-02"),
        make_change_record(1, "delete", 1),
        make_change_record(3, "delete", 9),
        make_change_record(4, "update", 8, employee_id=1),
        make_change_record(5, "insert", 50, hours=2, is_approved=True),
    ]
    assert_same_rows(
        run("change_feed_adjustments", **small_firm.tables(entry_changes=changes)),
        [
            (1, OCTOBER, 34, 26, 3270, 2470),
            (1, NOVEMBER, 24, 32, 2400, 3200),
            (4, OCTOBER, 6, 0, 480, 0),
            (None, None, 0, 2, 0, 0),
        ],
    )


def test_clock_based_lookback_excludes_project_closed_on_cutoff_date(run):
    projects = make_records(
        "projectid status closeddate",
        (1, "Closed", "2024-10-15"),
        (2, "Closed", "2024-10-16"),
        (3, "Closed", None),
        (4, "Active", "2024-10-15"),
    )
    entries = make_records(
        "projectid entrydate hours hourlyrate isbillable isapproved",
        *[
            (project_id, day, 2, 10, 0, 1)
            for project_id in range(1, 5)
            for day in ("2025-01-31", "2025-02-01")
        ],
    )
    assert_same_rows(
        run("lookback_drift", projects=projects, timesheet_entries=entries),
        [(202501, 1, "month", 2, 20), (202502, 2, "clock", 2, 20)],
    )


def test_fill_stub_dimensions_keeps_unmatched_keys_from_both_sides(run):
    members_df = run(
        "fill_stub_dimensions",
        src_projects=make_records(
            "project_id client_id office_id", (1, 5, 7), (2, 5, None)
        )
        * 2,
        src_clients=make_records(
            "client_id client_name industry", (5, " Acme ", "Law"), (6, "B", None)
        ),
    )
    assert_same_rows(
        members_df,
        [
            ("client", 5, " Acme ", "Law", True, 2),
            ("client", 6, "B", None, True, 0),
            ("office", 7, None, None, False, 1),
        ],
    )

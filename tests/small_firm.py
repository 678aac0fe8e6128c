"""Synthetic tables for a firm small enough to calculate every expected result by hand."""

from tests.helpers import make_records

PROJECTS = make_records(
    "project_id client_id office_id project_manager_id budget_usd status actual_end_date",
    (1, 10, 100, 1, 120000, "Active", None),
    (2, 10, None, 1, None, "OnHold", None),
    (3, 20, 100, 2, 100, "Closed", "2024-07-01"),
    (4, None, 200, 2, 600, "Closed", "2024-06-30"),
    (5, 30, 200, None, 600, "Cancelled", None),
    (6, 30, 200, None, 600, "Closed", None),
    (7, 20, 100, None, 600, "Closed", "2025-03-15"),
)

VERSIONS = make_records(
    "employee_version_id employee_id department role valid_from valid_to is_current",
    (11, 1, "Eng", "Analyst", "2024-01-01 00:00", "2024-10-15 14:00", False),
    (12, 1, "Eng", "Senior", "2024-10-15 14:00", None, True),
    (21, 2, "Ops", "Lead", "2024-10-05 00:00", None, True),
)

ENTRIES = make_records(
    "entry_id project_id employee_id entry_date hours is_billable hourly_rate_usd is_approved",
    (1, 1, 1, "2024-10-01", 8, True, 100, True),
    (2, 1, 1, "2024-10-15", 20, True, 120, True),  # on the date of a role change
    (3, 1, 1, "2024-10-31", 2, False, 50, True),  # non-billable but has a rate
    (4, 1, 1, "2024-10-20", 3, None, 10, True),  # neither billable nor non-billable
    (5, 1, 1, "2024-11-01", 24, True, 100, True),  # exactly 24 hours
    (6, 1, 1, "2024-10-01", 20, True, 100, False),
    (
        7,
        3,
        1,
        "2024-10-15",
        4.25,
        True,
        None,
        True,
    ),  # pushes the daily total over 24 hours
    (8, 2, 2, "2024-10-04", 5, True, 80, True),  # before the employee's first version
    (
        9,
        4,
        2,
        "2024-10-07",
        6,
        True,
        80,
        True,
    ),  # project closed before the lookback window
    (10, 5, 2, "2024-10-08", None, True, 80, True),
    (11, 99, 2, "2024-10-09", 1, True, 80, True),  # unknown project
    (12, 1, 9, "2024-10-10", 1, True, 70, True),  # unknown employee
)


def tables(
    projects=PROJECTS, versions=VERSIONS, entries=ENTRIES, **extra_tables
) -> dict[str, list[dict]]:
    """Return the landing tables, their operational counterparts and any `extra_tables`."""
    return {
        "src_projects": projects,
        "src_employees": versions,
        "src_timesheet_entries": entries,
        "projects": make_records(
            "projectid clientid officeid pmuserid budgetusd status closeddate",
            *dict.fromkeys(tuple(project.values()) for project in projects),
        ),
        "employees": make_records(
            "employeeid department role isactive",
            (1, "Eng", "Senior", 1),
            (2, "Ops", "Lead", 0),
        ),
        "timesheet_entries": make_records(
            "projectid employeeid entrydate hours isbillable hourlyrate isapproved",
            *([_as_number(value) for value in entry.values()][1:] for entry in entries),
        ),
        **extra_tables,
    }


def make_change_record(
    change_id: int, change_type: str, entry_id: int, **overrides
) -> dict:
    """Build a change log record. Non-deletes default to the entry's original values, if any."""
    original = next((row for row in ENTRIES if row["entry_id"] == entry_id), {})
    return {
        "change_id": change_id,
        "change_type": change_type,
        "changed_at": "2025-07-01 09:00",
        **({} if change_type == "delete" else original),
        "entry_id": entry_id,
        **overrides,
    }


def _as_number(value):
    return int(value) if isinstance(value, bool) else value

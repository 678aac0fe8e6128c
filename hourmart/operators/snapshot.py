"""The monthly snapshot: hours, revenue and prorated budget per project and employee.

All inputs are staged tables from the operational database.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmart.functions import dates
from hourmart.functions.measures import (
    monthly_budget,
    zero_if_null,
    sum_hours,
    sum_revenue,
)

DEFAULT_SNAPSHOT_MONTH = 202410

# A project is reported while it has an open status, and for a lookback period after it closes.
OPEN_STATUSES = ("Active", "OnHold")
CLOSED_STATUS = "Closed"
LOOKBACK_MONTHS = 3


def is_reportable(as_of: Column) -> Column:
    """Return whether a project is open, or closed at most `LOOKBACK_MONTHS` before `as_of`.

    A project that closed after `as_of` was still open at that time, so there is no upper bound.
    """
    recently_closed = F.col("closed_date") >= dates.subtract_months(
        as_of, LOOKBACK_MONTHS
    )
    status = F.col("status")
    return status.isin(*OPEN_STATUSES) | ((status == CLOSED_STATUS) & recently_closed)


def active_projects(projects: DataFrame, snapshot_month: int) -> DataFrame:
    """Return the projects that are reportable as of the first day of `snapshot_month`."""
    month_start = F.lit(dates.month_start(snapshot_month))
    return projects.filter(is_reportable(month_start)).drop("closed_date")


def active_projects_as_of(
    projects: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the projects reportable at `as_of` (default: now), with microsecond precision."""
    return projects.filter(is_reportable(dates.run_timestamp(as_of))).drop(
        "closed_date"
    )


def active_employees(employees: DataFrame) -> DataFrame:
    """Return currently active employees with their current attributes."""
    return employees.filter("is_active = 1").drop("is_active")


def entries_in_months(entries: DataFrame, months: Sequence[int]) -> DataFrame:
    """Filter to approved entries in the given months and add `snapshot_month`."""
    if not months:
        raise ValueError("At least one month is needed")
    month_starts = [dates.month_start(month) for month in months]
    # A plain date range predicate is pushed down to the scan, which can then skip row groups.
    in_range = F.col("entry_date").between(
        min(month_starts), F.last_day(F.lit(max(month_starts)))
    )
    return (
        entries.filter(in_range & (F.col("is_approved") == 1))
        .withColumn("snapshot_month", dates.year_month_int("entry_date"))
        .filter(F.col("snapshot_month").isin(*months))
    )


def monthly_hours(entries: DataFrame) -> DataFrame:
    """Aggregate by month, project and employee. Snapshot revenue includes non-billable work."""
    return entries.groupBy("snapshot_month", "project_id", "employee_id").agg(
        sum_hours("is_billable = 1").alias("billable_hours"),
        sum_hours("is_billable = 0").alias("non_billable_hours"),
        sum_revenue("true", "hourly_rate").alias("revenue_usd"),
    )


def project_totals(entries: DataFrame, months: Sequence[int]) -> DataFrame:
    """Sum all approved hours and their revenue by month and project, treating nulls as 0."""
    return (
        entries_in_months(entries, months)
        .groupBy("snapshot_month", "project_id")
        .agg(
            zero_if_null(sum_hours()).alias("total_hours"),
            zero_if_null(sum_revenue("true", "hourly_rate")).alias("revenue_usd"),
        )
    )


def join_project_hours(projects: DataFrame, hours: DataFrame) -> DataFrame:
    """Add each project's client, office and monthly budget to `hours`, dropping unmatched rows.

    The budget repeats on each of a project's rows and must not be summed across employees.
    """
    return hours.join(projects, "project_id").withColumn(
        "monthly_budget_usd", monthly_budget()
    )


def join_reportable_projects(projects: DataFrame, hours: DataFrame) -> DataFrame:
    """Apply `join_project_hours` to multiple months, each with its own lookback period."""
    reportable = is_reportable(dates.year_month_to_date("snapshot_month"))
    return join_project_hours(projects, hours).filter(reportable)


def attach_employee(df: DataFrame, employees: DataFrame) -> DataFrame:
    """Left join department and role, which are null for inactive and unknown employees."""
    employee_lookup = active_employees(employees).select(
        "employee_id", "department", "role"
    )
    return df.join(employee_lookup, "employee_id", "left")


def fct_project_monthly(
    projects: DataFrame,
    entries: DataFrame,
    employees: DataFrame,
    snapshot_month: int = DEFAULT_SNAPSHOT_MONTH,
) -> DataFrame:
    """Build one month's snapshot. The result does not depend on when the job runs."""
    return _build_month_snapshot(
        active_projects(projects, snapshot_month), entries, employees, snapshot_month
    )


def fct_project_monthly_as_of(
    projects: DataFrame,
    entries: DataFrame,
    employees: DataFrame,
    snapshot_month: int,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build one month's snapshot for the projects reportable at `as_of` (default: now)."""
    return _build_month_snapshot(
        active_projects_as_of(projects, as_of), entries, employees, snapshot_month
    )


def fct_project_months(
    projects: DataFrame, entries: DataFrame, employees: DataFrame, months: Sequence[int]
) -> DataFrame:
    """The union of `fct_project_monthly` over `months`, in one scan of the entries."""
    hours = monthly_hours(entries_in_months(entries, months))
    return _build_snapshot_rows(join_reportable_projects(projects, hours), employees)


def _build_month_snapshot(
    reportable_projects: DataFrame,
    entries: DataFrame,
    employees: DataFrame,
    snapshot_month: int,
) -> DataFrame:
    hours = monthly_hours(entries_in_months(entries, [snapshot_month]))
    return _build_snapshot_rows(
        join_project_hours(reportable_projects, hours), employees
    )


def _build_snapshot_rows(project_hours: DataFrame, employees: DataFrame) -> DataFrame:
    return attach_employee(project_hours, employees).select(
        "snapshot_month",
        "project_id",
        "employee_id",
        "client_id",
        "office_id",
        "department",
        "role",
        "billable_hours",
        "non_billable_hours",
        "revenue_usd",
        "monthly_budget_usd",
    )

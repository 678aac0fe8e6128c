"""The intermediate transformations from the sources to the two fact tables, exposed individually.

A build doesn't persist them. Use them to trace a fact row's lineage or find where it was dropped.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourmart.defaults import REFERENCE_RUN_TIME
from hourmart.functions.dates import format_timestamp
from hourmart.functions.measures import cast_decimals_to_double
from hourmart.operators import dimensions, snapshot, star
from hourmart.operators.snapshot import DEFAULT_SNAPSHOT_MONTH
from hourmart.sources.staged import read_staged


def stage_projects(spark: SparkSession, source: str) -> DataFrame:
    """Read and stage the operational projects."""
    return cast_decimals_to_double(read_staged(spark, source, "projects"))


def stage_entries(spark: SparkSession, source: str) -> DataFrame:
    """Read and stage the operational timesheet entries."""
    return cast_decimals_to_double(read_staged(spark, source, "timesheet_entries"))


def stage_employees(spark: SparkSession, source: str) -> DataFrame:
    """Read and stage the operational employees."""
    return read_staged(spark, source, "employees")


def stage_star_projects(spark: SparkSession, source: str) -> DataFrame:
    """Read and stage the landed projects."""
    return cast_decimals_to_double(read_staged(spark, source, "src_projects"))


def stage_employee_versions(spark: SparkSession, source: str) -> DataFrame:
    """Read and stage the landed employee versions, with `valid_to` as a string."""
    versions = read_staged(spark, source, "src_employees")
    return versions.withColumn("valid_to", format_timestamp("valid_to"))


def stage_approved_entries(spark: SparkSession, source: str) -> DataFrame:
    """Read and stage the landed entries, keeping only approved ones."""
    return cast_decimals_to_double(read_staged(spark, source, "src_timesheet_entries"))


def active_projects(
    spark: SparkSession, source: str, snapshot_month: int = DEFAULT_SNAPSHOT_MONTH
) -> DataFrame:
    """Return the projects in scope for a month's snapshot."""
    projects = read_staged(spark, source, "projects")
    return cast_decimals_to_double(snapshot.active_projects(projects, snapshot_month))


def active_projects_as_of(
    spark: SparkSession, source: str, as_of: datetime = REFERENCE_RUN_TIME
) -> DataFrame:
    """Return the projects in scope for a monthly load run at `as_of`."""
    return cast_decimals_to_double(
        snapshot.active_projects_as_of(read_staged(spark, source, "projects"), as_of)
    )


def active_employees(spark: SparkSession, source: str) -> DataFrame:
    """Return the employees whose department and role appear in a snapshot."""
    return snapshot.active_employees(read_staged(spark, source, "employees"))


def entries_in_month(
    spark: SparkSession, source: str, snapshot_month: int = DEFAULT_SNAPSHOT_MONTH
) -> DataFrame:
    """Return the entries in scope for a month's snapshot."""
    return cast_decimals_to_double(_snapshot_entries(spark, source, snapshot_month))


def monthly_hours(
    spark: SparkSession, source: str, snapshot_month: int = DEFAULT_SNAPSHOT_MONTH
) -> DataFrame:
    """Return a month's totals per project and employee, before projects are filtered."""
    return cast_decimals_to_double(_monthly_hours(spark, source, snapshot_month))


def join_project_hours(
    spark: SparkSession, source: str, snapshot_month: int = DEFAULT_SNAPSHOT_MONTH
) -> DataFrame:
    """Join a month's totals to the reportable projects, keeping all project attributes."""
    projects = snapshot.active_projects(
        read_staged(spark, source, "projects"), snapshot_month
    )
    hours = _monthly_hours(spark, source, snapshot_month)
    return cast_decimals_to_double(snapshot.join_project_hours(projects, hours))


def attach_employee(
    spark: SparkSession, source: str, snapshot_month: int = DEFAULT_SNAPSHOT_MONTH
) -> DataFrame:
    """Enrich a month's totals for all projects with each employee's current department and role."""
    hours = _monthly_hours(spark, source, snapshot_month)
    return cast_decimals_to_double(
        snapshot.attach_employee(hours, read_staged(spark, source, "employees"))
    )


def attach_employee_version(spark: SparkSession, source: str) -> DataFrame:
    """Join each approved entry to the employee version that the star schema attributes it to."""
    return cast_decimals_to_double(_attributed_entries(spark, source))


def monthly_version_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return the star fact table's totals before unknown projects are filtered out."""
    return cast_decimals_to_double(
        star.monthly_version_hours(_attributed_entries(spark, source))
    )


def attach_project_keys(spark: SparkSession, source: str) -> DataFrame:
    """Compute the star fact table as a build would, without publishing it."""
    monthly_totals = star.monthly_version_hours(_attributed_entries(spark, source))
    projects = dimensions.dim_project(read_staged(spark, source, "src_projects"))
    return cast_decimals_to_double(star.attach_project_keys(monthly_totals, projects))


def _snapshot_entries(
    spark: SparkSession, source: str, snapshot_month: int
) -> DataFrame:
    entries = read_staged(spark, source, "timesheet_entries")
    return snapshot.entries_in_months(entries, [snapshot_month])


def _monthly_hours(spark: SparkSession, source: str, snapshot_month: int) -> DataFrame:
    return snapshot.monthly_hours(_snapshot_entries(spark, source, snapshot_month))


def _attributed_entries(spark: SparkSession, source: str) -> DataFrame:
    entries = read_staged(spark, source, "src_timesheet_entries")
    employees = dimensions.dim_employee(read_staged(spark, source, "src_employees"))
    return star.attach_employee_version(entries, employees)

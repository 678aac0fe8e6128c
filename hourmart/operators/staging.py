"""The staging layer: standardizes column names and fills in the defaults that models rely on.

Staging never deduplicates, so that the data quality checks can report duplicates.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.dates import timestamp_ntz_literal
from hourmart.functions.measures import zero_if_null

# Sentinel valid_to for an employee version that is still current.
OPEN_ENDED = datetime(9999, 12, 31)

# Maps the operational database's column names to their staged names.
STAGED_NAMES = {
    "projectid": "project_id",
    "projectcode": "project_code",
    "projectname": "project_name",
    "clientid": "client_id",
    "pmuserid": "pm_user_id",
    "officeid": "office_id",
    "budgetusd": "budget_usd",
    "closeddate": "closed_date",
    "employeeid": "employee_id",
    "employeename": "employee_name",
    "teamcode": "team_code",
    "isactive": "is_active",
    "entrydate": "entry_date",
    "hourlyrate": "hourly_rate",
    "isbillable": "is_billable",
    "isapproved": "is_approved",
}


def stage_projects(projects: DataFrame) -> DataFrame:
    """Rename operational project columns to snake case and fill null budgets with 0."""
    return _fill_null_budget(_rename_to_snake_case(projects))


def stage_entries(timesheet_entries: DataFrame) -> DataFrame:
    """Rename operational entry columns to snake case, keeping unapproved rows and integer flags."""
    return _rename_to_snake_case(timesheet_entries)


def stage_employees(employees: DataFrame) -> DataFrame:
    """Rename operational employee columns to snake case."""
    return _rename_to_snake_case(employees)


def stage_star_projects(src_projects: DataFrame) -> DataFrame:
    """Stage landed projects, filling null budgets with 0."""
    return _fill_null_budget(src_projects)


def stage_employee_versions(src_employees: DataFrame) -> DataFrame:
    """Fill null `valid_to` values with `OPEN_ENDED`, so range predicates need no null handling."""
    return src_employees.withColumn(
        "valid_to", F.coalesce("valid_to", timestamp_ntz_literal(OPEN_ENDED))
    )


def stage_approved_entries(src_entries: DataFrame) -> DataFrame:
    """Keep only approved landed entries. A null `is_approved` is treated as false."""
    return src_entries.filter("is_approved")


STAGES = {
    "projects": stage_projects,
    "timesheet_entries": stage_entries,
    "employees": stage_employees,
    "src_projects": stage_star_projects,
    "src_employees": stage_employee_versions,
    "src_timesheet_entries": stage_approved_entries,
}


def _rename_to_snake_case(df: DataFrame) -> DataFrame:
    return df.toDF(*(STAGED_NAMES.get(name, name) for name in df.columns))


def _fill_null_budget(projects: DataFrame) -> DataFrame:
    return projects.withColumn("budget_usd", zero_if_null("budget_usd"))

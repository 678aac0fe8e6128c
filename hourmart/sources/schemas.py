"""Column names and types of every source table.

All columns are nullable: data quality checks validate the constraints, so invalid rows must load.
"""

_PROJECT = {
    "project_id": "bigint",
    "project_code": "string",
    "project_name": "string",
    "client_id": "bigint",
    "project_manager_id": "bigint",
    "office_id": "bigint",
    "start_date": "date",
    "planned_end_date": "date",
    "actual_end_date": "date",
    "budget_usd": "decimal(18,2)",
    "status": "string",
    "updated_at": "timestamp_ntz",
}

_ENTRY = {
    "entry_id": "bigint",
    "project_id": "bigint",
    "employee_id": "bigint",
    "entry_date": "date",
    "hours": "decimal(9,2)",
    "is_billable": "boolean",
    "hourly_rate_usd": "decimal(9,2)",
    "is_approved": "boolean",
    "approved_at": "timestamp_ntz",
    "created_at": "timestamp_ntz",
}

SCHEMAS: dict[str, dict[str, str]] = {
    # The operational database, which feeds the monthly snapshot.
    "projects": {
        "projectid": "bigint",
        "projectcode": "string",
        "projectname": "string",
        "clientid": "bigint",
        "pmuserid": "bigint",
        "officeid": "bigint",
        "budgetusd": "decimal(18,2)",
        "status": "string",
        "closeddate": "date",
    },
    "employees": {
        "employeeid": "bigint",
        "employeename": "string",
        "department": "string",
        "role": "string",
        "teamcode": "string",
        "isactive": "int",
    },
    "timesheet_entries": {
        "projectid": "bigint",
        "employeeid": "bigint",
        "entrydate": "date",
        "hours": "decimal(9,2)",
        "hourlyrate": "decimal(9,2)",
        "isbillable": "int",
        "isapproved": "int",
    },
    # Landing tables, which feed the star schema. Rows that share a key are redelivered duplicates.
    "src_projects": _PROJECT,
    "src_employees": {
        "employee_version_id": "bigint",
        "employee_id": "bigint",
        "employee_code": "string",
        "full_name": "string",
        "email": "string",
        "department": "string",
        "role": "string",
        "team_code": "string",
        "hire_date": "date",
        "termination_date": "date",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "is_current": "boolean",
    },
    "src_timesheet_entries": _ENTRY,
    # Master data that supplements the star schema.
    "src_clients": {
        "client_id": "bigint",
        "client_name": "string",
        "industry": "string",
        "parent_client_id": "bigint",
    },
    "src_offices": {
        "office_id": "bigint",
        "office_name": "string",
        "city": "string",
        "region_name": "string",
    },
    "src_budget_allocations": {
        "allocation_id": "bigint",
        "project_id": "bigint",
        "budget_month": "date",
        "allocated_usd": "decimal(18,2)",
    },
    # CDC and file feeds. A higher change_id is more recent, regardless of arrival order.
    "entry_changes": {
        "change_id": "bigint",
        "change_type": "string",
        "changed_at": "timestamp_ntz",
        **_ENTRY,
    },
    "project_changes": {"change_id": "bigint", **_PROJECT},
    "entry_file_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    # Daily full snapshots of `employees`. Within a snapshot, a higher copy_row_id was read later.
    "employee_copies": {
        "copy_row_id": "bigint",
        "copy_date": "date",
        "employeeid": "bigint",
        "employeename": "string",
        "department": "string",
        "role": "string",
        "teamcode": "string",
        "isactive": "int",
    },
}

SNAPSHOT_SOURCES = ("projects", "timesheet_entries", "employees")
STAR_SOURCES = ("src_timesheet_entries", "src_employees", "src_projects")

ENTRY_COLUMNS = tuple(_ENTRY)


def schema_of(table: str) -> str:
    """Return the table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table].items()
    )

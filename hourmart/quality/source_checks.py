"""Source data checks for quality issues that a build would silently ignore."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.sketches import as_sketchable, distinct_sketch
from hourmart.operators import history, staging
from hourmart.operators.joins import filter_not_null, salted_join
from hourmart.operators.ordering import add_preceding_max
from hourmart.quality.checks import check_unique, missing_parents

# Reads a source table by name.
Reader = Callable[[str], DataFrame]

LANDED_KEYS = {
    "src_projects": "project_id",
    "src_employees": "employee_version_id",
    "src_timesheet_entries": "entry_id",
}

REQUIRED_VALUES = {
    "timesheet_entries": ("projectid", "employeeid"),
    "src_timesheet_entries": ("project_id", "employee_id", "entry_date"),
    "src_employees": ("employee_id", "valid_from"),
}

# (child table, foreign key column, parent table, parent key column)
FOREIGN_KEYS = (
    ("timesheet_entries", "projectid", "projects", "projectid"),
    ("timesheet_entries", "employeeid", "employees", "employeeid"),
    ("src_timesheet_entries", "project_id", "src_projects", "project_id"),
    ("src_timesheet_entries", "employee_id", "src_employees", "employee_id"),
    ("src_projects", "project_manager_id", "src_employees", "employee_id"),
    ("src_projects", "client_id", "src_clients", "client_id"),
    ("src_projects", "office_id", "src_offices", "office_id"),
)


def find_duplicate_keys(read_table: Reader) -> DataFrame:
    """Return duplicate primary key values in the landed tables after staging."""
    return _union(
        check_unique(staging.STAGES[table](read_table(table)), key).selectExpr(
            f"'{table}' AS table_name", f"{key} AS key_value", "occurrences"
        )
        for table, key in LANDED_KEYS.items()
    )


def find_missing_values(read_table: Reader) -> DataFrame:
    """Return one row per null in a required staged column, with columns identifying the record."""
    context_cols = ("project_id", "employee_id", "entry_date", "hours")

    def find_nulls(table: str, required_cols: tuple[str, ...]) -> DataFrame:
        staged_df = staging.STAGES[table](read_table(table))
        null_checks = {
            name: f"{staging.STAGED_NAMES.get(name, name)} IS NULL"
            for name in required_cols
        }
        null_names_sql = ", ".join(
            f"if({is_null}, '{name}', NULL)" for name, is_null in null_checks.items()
        )
        return staged_df.filter(" OR ".join(null_checks.values())).selectExpr(
            f"'{table}' AS table_name",
            f"explode(array_compact(array({null_names_sql}))) AS column_name",
            f"bigint({LANDED_KEYS.get(table, 'NULL')}) AS row_id",
            *(name for name in context_cols if name in staged_df.columns),
        )

    return _union(
        find_nulls(table, required_cols)
        for table, required_cols in REQUIRED_VALUES.items()
    )


def find_orphan_keys(read_table: Reader) -> DataFrame:
    """Return orphaned foreign key values with their row counts."""
    return _union(
        missing_parents(read_table(child), column, read_table(parent), key).selectExpr(
            f"'{child}' AS table_name", f"'{column}' AS column_name", "*"
        )
        for child, column, parent, key in FOREIGN_KEYS
    )


def find_invalid_version_ranges(versions: DataFrame) -> DataFrame:
    """Return employee versions with a null start, an inverted range, a gap or an overlap.

    The star fact drops hours that fall in a gap and double-counts hours that fall in an overlap.
    """
    ranges = (
        history.with_valid_days(filter_not_null(versions, "employee_id"))
        .select("employee_version_id", "employee_id", "first_day", "end_day")
        .distinct()
    )
    invalid_ranges = ranges.filter(
        "first_day IS NULL OR end_day < first_day"
    ).selectExpr(
        "employee_version_id",
        "employee_id",
        "if(first_day IS NULL, 'no_start', 'inverted') AS issue",
    )
    with_prior_max_end = add_preceding_max(
        ranges.filter("first_day < end_day"),
        keys=["employee_id"],
        order=["first_day", "employee_version_id"],
        value="end_day",
        name="reach",
    )
    gaps_and_overlaps = with_prior_max_end.filter("first_day != reach").selectExpr(
        "employee_version_id",
        "employee_id",
        "if(first_day > reach, 'gap', 'overlap') AS issue",
        "least(first_day, reach) AS from_date",
        "abs(datediff(least(reach, end_day), first_day)) AS days",
    )
    return _union([gaps_and_overlaps, invalid_ranges])


def find_entries_outside_lifecycle(
    entries: DataFrame, versions: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return entries dated outside their project or employment date range."""
    entry_cols = ("entry_id", "project_id", "employee_id", "entry_date")

    def find_out_of_range(
        ranges: DataFrame, join_key: str, before_col: str, after_col: str
    ) -> DataFrame:
        ranges = ranges.toDF(join_key, "first_day", "last_day")
        is_before = "entry_date < first_day"
        is_after = "entry_date > last_day"
        out_of_range = salted_join(
            entries, ranges, [join_key], where=f"{is_before} OR {is_after}"
        )
        return out_of_range.selectExpr(
            *entry_cols, f"{is_before} AS {before_col}", f"{is_after} AS {after_col}"
        )

    project_dates = projects.select(
        "project_id", "start_date", "actual_end_date"
    ).distinct()
    violations = _union(
        [
            find_out_of_range(
                project_dates, "project_id", "before_project", "after_project"
            ),
            find_out_of_range(
                history.get_employment_dates(versions),
                "employee_id",
                "before_hire",
                "after_termination",
            ),
        ]
    )
    flag_cols = violations.drop(*entry_cols).columns
    return violations.groupBy(*entry_cols).agg(
        *((F.count_if(flag) > 0).alias(flag) for flag in flag_cols)
    )


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per column in one scan."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count(*) - count({name}) AS null_count"),
            F.hll_sketch_estimate(distinct_sketch(name)).alias("distinct_estimate"),
        )
        for name in df.columns
    ]
    hashed_df = df.select(*map(as_sketchable, df.columns))
    profile_df = hashed_df.agg(F.array(*profiles).alias("profiles"))
    return profile_df.select(F.lit(table).alias("table_name"), F.inline("profiles"))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

"""Data quality checks that the build's models must pass."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.operators.joins import filter_not_null
from hourmart.quality.checks import check_daily_hours

# Columns that must be both unique and non-null.
PRIMARY_KEYS = {
    "stg_projects": "project_id",
    "stg_employees": "employee_id",
    "stg_src_projects": "project_id",
    "stg_src_employees": "employee_version_id",
    "stg_src_timesheet_entries": "entry_id",
    "dim_project": "project_key",
    "dim_employee": "employee_key",
    "dim_client": "client_key",
    "dim_office": "office_key",
    "dim_date": "date_key",
}

# Additional columns that must be non-null.
REQUIRED_COLUMNS = {
    "stg_timesheet_entries": ("project_id", "employee_id"),
    "stg_src_employees": ("employee_id",),
    "stg_src_timesheet_entries": ("project_id", "employee_id", "entry_date"),
    "dim_employee": ("employee_id", "valid_from"),
    "fct_project_monthly": ("snapshot_month", "project_id", "employee_id"),
    "fct_timesheet_monthly": ("project_key", "employee_key", "report_month"),
}

# Dimensions that the star fact's foreign keys are checked against for referential integrity.
FACT_DIMENSIONS = ("dim_project", "dim_employee", "dim_client", "dim_office")


@dataclass(frozen=True)
class Check:
    """A 'unique', 'not_null', 'daily_hours' or 'relationships' check on a model's column.

    A 'relationships' check also sets the `parent` model, which has a column of the same name.
    """

    model: str
    name: str
    column: str
    parent: str | None = None


CHECKS = (
    *(Check(model, "unique", key) for model, key in PRIMARY_KEYS.items()),
    *(Check(model, "not_null", key) for model, key in PRIMARY_KEYS.items()),
    *(
        Check(model, "not_null", column)
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *(
        Check(
            "fct_timesheet_monthly", "relationships", PRIMARY_KEYS[dimension], dimension
        )
        for dimension in FACT_DIMENSIONS
    ),
    Check("stg_src_timesheet_entries", "daily_hours", "hours"),
)


def get_checks_for_models(models: Collection[str]) -> list[Check]:
    return [check for check in CHECKS if check.model in models]


def run_checks(
    models: Mapping[str, DataFrame], checks: Sequence[Check] = CHECKS
) -> DataFrame:
    """Return one row per check with its number of `failures` and whether it `passed`.

    All checks run in one query plan. A model's 'not_null' checks share a scan with its primary
    key's 'unique' check, and its 'relationships' checks share another.
    """
    results = []
    for model in dict.fromkeys(check.model for check in checks):
        model_checks = [check for check in checks if check.model == model]
        for failure_counts in _count_failures(models, models[model], model_checks):
            results.append(failure_counts.selectExpr(f"'{model}'", "*"))
    report = reduce(DataFrame.union, results).toDF(
        "model", "check_name", "column_name", "failures"
    )
    return report.selectExpr("*", "failures = 0 AS passed")


def _count_failures(
    models: Mapping[str, DataFrame], df: DataFrame, checks: Sequence[Check]
) -> Iterator[DataFrame]:
    """Yield DataFrames with the type, column and failure count of each check on one model."""
    checks_by_type = {
        check_type: []
        for check_type in ("unique", "not_null", "relationships", "daily_hours")
    }
    for check in checks:
        if check.name not in checks_by_type:
            raise ValueError(f"Unknown kind of check: {check.name!r}")
        checks_by_type[check.name].append(check)

    null_exprs = {
        check: f"count_if({check.column} IS NULL)"
        for check in checks_by_type["not_null"]
    }
    for unique_check in checks_by_type["unique"]:
        null_aggs = [
            F.expr(f"{expr} AS null_{check.column}")
            for check, expr in null_exprs.items()
        ]
        key_counts = df.groupBy(unique_check.column).agg(
            F.count("*").alias("occurrences"), *null_aggs
        )
        duplicate_exprs = {
            unique_check: f"count_if({unique_check.column} IS NOT NULL AND occurrences > 1)"
        }
        yield _aggregate_failures(
            key_counts,
            duplicate_exprs
            | {check: f"sum(null_{check.column})" for check in null_exprs},
        )
        null_exprs = {}
    if null_exprs:
        yield _aggregate_failures(df, null_exprs)
    if checks_by_type["relationships"]:
        yield _count_orphans(models, df, checks_by_type["relationships"])
    for check in checks_by_type["daily_hours"]:
        yield _aggregate_failures(check_daily_hours(df), {check: "count(*)"})


def _count_orphans(
    models: Mapping[str, DataFrame], df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Count orphaned rows per check, grouping all foreign and parent keys in one shuffle."""
    stack_args = ", ".join(f"{i}, {check.column}" for i, check in enumerate(checks))
    key_dfs = [
        df.selectExpr(
            f"stack({len(checks)}, {stack_args}) AS (place, value)", "1 AS uses"
        )
    ]
    for i, check in enumerate(checks):
        key_dfs.append(models[check.parent].selectExpr(str(i), check.column, "0"))
    grouped_keys = filter_not_null(reduce(DataFrame.union, key_dfs), "value").groupBy(
        "place", "value"
    )
    return _aggregate_failures(
        grouped_keys.agg(F.expr("sum(uses) * min(uses) AS orphans")),
        {
            check: f"sum(orphans) FILTER (WHERE place = {index})"
            for index, check in enumerate(checks)
        },
    )


def _aggregate_failures(df: DataFrame, failure_exprs: Mapping[Check, str]) -> DataFrame:
    """Evaluate each check's SQL failure count over `df` and return one row per check."""
    structs = [
        f"('{c.name}', '{c.column}', coalesce({expr}, 0))"
        for c, expr in failure_exprs.items()
    ]
    return df.selectExpr(f"array({', '.join(structs)}) AS counts").selectExpr(
        "inline(counts)"
    )

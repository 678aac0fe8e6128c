"""User-defined data quality checks on the build's models, each with a configurable severity."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from string import Formatter

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class CustomCheck:
    """A check defined by a SQL query, `violations`, that returns a model's failing rows.

    The query references that model as `{model}` and others by name, such as `{dim_date}`. Escape
    literal braces by doubling them. With severity 'error' a violation blocks downstream models,
    and with 'warn' it is only reported.
    """

    name: str
    model: str
    violations: str
    severity: str = "error"

    def __post_init__(self) -> None:
        if self.severity not in ("error", "warn"):
            raise ValueError(f"The severity of {self.name} must be 'error' or 'warn'")

    @property
    def needs(self) -> set[str]:
        """The names of the models that must be built for the check to run."""
        placeholders = {
            field for _, field, _, _ in Formatter().parse(self.violations) if field
        }
        return placeholders - {"model"} | {self.model}

    def count(self, models: Mapping[str, DataFrame]) -> int:
        df = models[self.model]
        dependencies = {name: models[name] for name in self.needs}
        return df.sparkSession.sql(self.violations, model=df, **dependencies).count()

    def status(self, failure_count: int | None) -> str:
        """Return the status for a failure count, where None means the check was skipped."""
        if not failure_count:
            return "skipped" if failure_count is None else "passed"
        return "failed" if self.severity == "error" else "warned"


def rows_where(condition: str) -> str:
    return f"SELECT * FROM {{model}} WHERE {condition}"


def not_null(column: str) -> str:
    return rows_where(f"{column} IS NULL")


def unique(column: str, among: str = "true") -> str:
    """Build a query for duplicate non-null values in the rows matching the `among` predicate."""
    subquery = rows_where(f"{column} IS NOT NULL AND ({among})")
    return f"SELECT {column} FROM ({subquery}) GROUP BY {column} HAVING count(*) > 1"


def relationship(column: str, parent: str, key: str) -> str:
    """Build a query for rows whose non-null `column` has no matching `key` in model `parent`."""
    subquery = rows_where(f"{column} IS NOT NULL")
    return (
        f"SELECT * FROM ({subquery}) c ANTI JOIN {{{parent}}} p ON c.{column} = p.{key}"
    )


RULES = {
    "query": str,
    "rows_where": rows_where,
    "not_null": not_null,
    "unique": unique,
    "relationship": relationship,
}

DEFAULT_CUSTOM_CHECKS = (
    CustomCheck(
        "binary_active", "stg_employees", rows_where("is_active NOT IN (0, 1)")
    ),
    CustomCheck("budget_sign", "dim_project", rows_where("budget_usd < 0")),
    CustomCheck(
        "known_status",
        "stg_src_projects",
        rows_where("status NOT IN ('Active', 'OnHold', 'Closed', 'Cancelled')"),
        "warn",
    ),
    CustomCheck(
        "one_current", "dim_employee", unique("employee_id", among="is_current"), "warn"
    ),
    CustomCheck("has_role", "fct_project_monthly", not_null("role"), "warn"),
    CustomCheck(
        "in_calendar",
        "fct_timesheet_monthly",
        relationship("report_month", "dim_date", "date_key"),
        "warn",
    ),
)


def read_custom_checks(path: str) -> list[CustomCheck]:
    """Load custom checks from a local JSON file.

    The file contains a list of objects with `name`, `model`, `rule` and an optional `severity`.
    `rule` is a key of `RULES` followed by its arguments, such as ["unique", "email"].
    """
    checks = []
    for config in json.loads(Path(path).read_text()):
        try:
            rule, *arguments = config.pop("rule")
            checks.append(CustomCheck(violations=RULES[rule](*arguments), **config))
        except (KeyError, TypeError) as exc:
            raise ValueError(f"{path} holds a malformed check: {exc!r}") from exc
    return checks

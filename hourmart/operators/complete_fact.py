"""A variant of the star schema's fact table that counts every approved entry exactly once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmart.functions.dates import report_month
from hourmart.functions.measures import sum_entry_measures
from hourmart.operators.history import attach_effective_version
from hourmart.operators.joins import (
    deduplicate_entries,
    filter_not_null,
    hint_shuffle_join,
    join_projects,
)

# Entries with a null in any of these columns are excluded from all fact tables.
REQUIRED_KEY_COLUMNS = ("project_id", "employee_id", "entry_date")

_MEASURES = ("billable_hours", "total_hours", "revenue_usd")


def has_missing_key() -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_KEY_COLUMNS))


def unplaceable_entries(entries: DataFrame) -> DataFrame:
    """Return distinct entries that lack required keys, with a `reason` listing the missing keys."""
    reasons = [
        F.when(F.col(name).isNull(), f"missing {name}") for name in REQUIRED_KEY_COLUMNS
    ]
    invalid_entries = entries.filter(has_missing_key()).distinct()
    return invalid_entries.withColumn("reason", F.concat_ws(", ", *reasons))


def complete_fact(
    entries: DataFrame, versions: DataFrame, projects: DataFrame
) -> DataFrame:
    """Aggregate entries that have all required keys into monthly totals and an `entries` count.

    Entries without a valid employee version get a null `employee_key`. Entries for an unknown
    project get null client and office keys.
    """
    valid_entries = deduplicate_entries(filter_not_null(entries, *REQUIRED_KEY_COLUMNS))
    monthly_totals = (
        attach_effective_version(valid_entries, versions, "employee_version_id")
        .groupBy("project_id", "employee_id", "employee_version_id", report_month())
        .agg(F.count("*").alias("entries"), *sum_entry_measures(*_MEASURES))
    )
    enriched = join_projects(
        monthly_totals,
        hint_shuffle_join(projects),
        "client_id",
        "office_id",
        how="left",
    )
    return enriched.selectExpr(
        "project_id AS project_key",
        "employee_id",
        "employee_version_id AS employee_key",
        "report_month",
        "client_id AS client_key",
        "office_id AS office_key",
        "entries",
        *_MEASURES,
    )

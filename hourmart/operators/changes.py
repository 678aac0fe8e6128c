"""Apply change feeds. All operations are idempotent and independent of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.dates import timestamp_ntz_literal
from hourmart.operators import dimensions, staging
from hourmart.operators.joins import repartition_by_key, deduplicate_entries
from hourmart.sources.schemas import ENTRY_COLUMNS


def tracked_entries(
    entries: DataFrame, columns: Sequence[str] = ENTRY_COLUMNS
) -> DataFrame:
    """Deduplicate entries and initialize the change-tracking columns of `latest_entry_changes`."""
    return deduplicate_entries(entries).selectExpr(
        *columns, "bigint(NULL) AS last_change_id", "false AS is_deleted"
    )


def repartition_changes(changes: DataFrame) -> DataFrame:
    """Repartition changes by entry into bounded partitions. Superseded changes may be dropped."""

    def keep_latest_change(skewed_rows: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "change_id").alias(name)
            for name in skewed_rows.drop("entry_id").columns
        ]
        return (
            skewed_rows.groupBy("entry_id")
            .agg(*latest_values)
            .select(*skewed_rows.columns)
        )

    return repartition_by_key(changes, "entry_id", keep_latest_change)


def latest_entry_changes(changes: DataFrame) -> DataFrame:
    """Return the latest state of each changed entry, with `last_change_id` and `is_deleted`."""
    # Aggregating each column separately keeps this a hash aggregate; tied rows are duplicates.
    agg_exprs = [f"max_by({name}, change_id) AS {name}" for name in ENTRY_COLUMNS[1:]]
    return changes.groupBy("entry_id").agg(
        *map(F.expr, agg_exprs),
        F.max("change_id").alias("last_change_id"),
        F.expr("max_by(change_type = 'delete', change_id) AS is_deleted"),
    )


def latest_states(tracked: DataFrame) -> DataFrame:
    """Return the latest row per entry, given rows with the `latest_entry_changes` schema."""
    sort_key = "coalesce(last_change_id, -9223372036854775808)"
    agg_exprs = [
        f"max_by({name}, {sort_key}) AS {name}"
        for name in tracked.drop("entry_id").columns
    ]
    return tracked.groupBy("entry_id").agg(*map(F.expr, agg_exprs))


def newer_changes(changes: DataFrame, tracked: DataFrame) -> DataFrame:
    """Return each entry's latest change, unless `tracked` already reflects it or a later one.

    The `previous` struct holds the superseded row, or null for a new entry.
    """
    previous = tracked.select("entry_id", F.struct(*tracked.columns).alias("previous"))
    return (
        latest_entry_changes(changes)
        .join(previous, "entry_id", "left")
        .filter(
            "previous.last_change_id IS NULL OR previous.last_change_id < last_change_id"
        )
    )


def upsert_projects(dim_project: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into the project dimension, keeping each project's most recently updated row.

    Ties on `updated_at` go to the latest change, and any change takes precedence over the original
    row. The result includes `last_change_id` and `action` ('inserted', 'updated' or 'kept') so
    that further changes can be applied incrementally. `was_repeated` flags projects that
    previously had multiple rows in the dimension.
    """
    if "action" not in dim_project.columns:
        dim_project = dim_project.withColumn("action", F.lit("kept"))
    if "was_repeated" not in dim_project.columns:
        dim_project = dim_project.withColumn("was_repeated", F.lit(False))
    incoming = dimensions.dim_project(staging.stage_star_projects(changes))
    candidates = dim_project.unionByName(
        incoming.withColumnRenamed("change_id", "last_change_id"),
        allowMissingColumns=True,
    )
    value_cols = [
        name for name in incoming.columns if name not in ("project_key", "change_id")
    ]
    latest_row = F.max_by(
        F.struct(*value_cols, "last_change_id"),
        F.struct("updated_at", "last_change_id"),
    )
    is_original = F.count_if(F.col("action") != "inserted") > 0
    action = (
        F.when(~F.col("is_original"), "inserted")
        .when(F.col("winner.last_change_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    return (
        candidates.groupBy("project_key")
        .agg(
            latest_row.alias("winner"),
            is_original.alias("is_original"),
            F.expr("count(action) > 1 OR count_if(was_repeated) > 0 AS was_repeated"),
        )
        .select("project_key", "winner.*", action.alias("action"), "was_repeated")
    )


def merge_versions(dim_employee: DataFrame, src_employees: DataFrame) -> DataFrame:
    """Upsert source versions into the employee dimension by `employee_key`.

    `action` records the last change to each version: 'inserted', 'closed' (previously open-ended),
    'corrected' (any other update) or 'unchanged'. Versions missing from the source are retained.
    """
    source = src_employees.distinct().withColumn(
        "has_end", F.col("valid_to").isNotNull()
    )
    incoming = dimensions.dim_employee(staging.stage_employee_versions(source))
    value_cols = [
        name for name in incoming.columns if name not in ("employee_key", "has_end")
    ]
    if "action" not in dim_employee.columns:
        dim_employee = dim_employee.distinct().withColumn("action", F.lit("unchanged"))

    old_df = dim_employee.select(
        "employee_key", F.struct(*value_cols).alias("old"), "action"
    )
    new_df = incoming.select(
        "employee_key", F.struct(*value_cols).alias("new"), "has_end"
    )
    was_open = F.col("old.valid_to") == timestamp_ntz_literal(staging.OPEN_ENDED)
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.expr("new <=> old AND action != 'unchanged'"), F.col("action"))
        .when(was_open & F.col("has_end"), "closed")
        .when(F.col("new") != F.col("old"), "corrected")
        .otherwise(F.col("action"))
    )
    return (
        old_df.join(new_df, "employee_key", "full")
        .select(
            "employee_key",
            F.coalesce("new", "old").alias("kept"),
            action.alias("action"),
        )
        .select("employee_key", "kept.*", "action")
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the distinct values of `columns` whose row counts differ between the DataFrames."""
    signed_rows = old_df.selectExpr(*columns, "-1 AS sign").union(
        new_df.selectExpr(*columns, "1")
    )
    return (
        signed_rows.groupBy(*columns)
        .agg(F.sum("sign").alias("gain"))
        .filter("gain != 0")
        .drop("gain")
    )

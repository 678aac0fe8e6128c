"""Derive SCD Type 2 employee history from daily snapshots of a current-state table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Attributes that start a new version when they change, keyed by snapshot column name.
TRACKED_COLUMNS = {
    "employeename": "employee_name",
    "department": "department",
    "role": "role",
    "teamcode": "team_code",
    "isactive": "is_active",
}


def get_daily_versions(snapshots: DataFrame) -> DataFrame:
    """Return each employee's last row per snapshot as a version valid from its `copy_date`."""
    # Aggregating each column separately preserves nulls; tied rows are exact duplicates.
    latest_values = [
        F.max_by(src, "copy_row_id").alias(dst) for src, dst in TRACKED_COLUMNS.items()
    ]
    return (
        snapshots.groupBy(F.col("employeeid").alias("employee_id"), "copy_date")
        .agg(F.max("copy_row_id").alias("employee_version_id"), *latest_values)
        .withColumn("valid_from", F.col("copy_date"))
    )


def merge_consecutive_versions(
    daily_versions: DataFrame, snapshot_dates: Sequence[date | str]
) -> DataFrame:
    """Merge an employee's unchanged rows on consecutive `snapshot_dates` into a single version.

    A version keeps the id and start of its first row, and ends on the snapshot date after its last
    row. Window partitions hold one row per day, so their size is bounded by the date range.
    """
    sorted_dates = F.split(
        F.lit(",".join(sorted(map(str, snapshot_dates)))), ","
    ).try_cast("array<date>")
    window = Window.partitionBy("employee_id").orderBy("copy_date")
    state = F.struct(*TRACKED_COLUMNS.values())
    continues_run = state.eqNullSafe(F.lag(state).over(window)) & F.col(
        "copy_date"
    ).eqNullSafe(F.lag("next_copy").over(window))
    return (
        daily_versions.withColumn(
            "next_copy",
            F.get(sorted_dates, F.array_position(sorted_dates, F.col("copy_date"))),
        )
        .withColumn("starts", ~continues_run)
        .withColumn("run", F.count_if("starts").over(window))
        .groupBy("employee_id", "run", *TRACKED_COLUMNS.values())
        .agg(
            F.min_by("employee_version_id", "copy_date").alias("employee_version_id"),
            F.min("valid_from").alias("valid_from"),
            F.max_by("next_copy", "copy_date").alias("valid_to"),
        )
        .select(
            "employee_version_id",
            "employee_id",
            *TRACKED_COLUMNS.values(),
            "valid_from",
            "valid_to"
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )

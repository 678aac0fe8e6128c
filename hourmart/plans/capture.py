"""Maintain an SCD Type 2 employee history from daily snapshots of the employees table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.operators.captures import get_daily_versions, merge_consecutive_versions
from hourmart.operators.joins import filter_not_null
from hourmart.sources.readers import read_source
from hourmart.storage.tables import Table, Warehouse, partition_values

HISTORY_TABLE = "captured_employee_versions"


def apply_daily_snapshots(table: Table, snapshots: DataFrame) -> None:
    """Expire and insert employee versions from full daily `snapshots` in a single commit.

    The latest snapshot date is stored as the run ID and acts as a high-water mark. Snapshots on or
    before that date are filtered out at the scan, so reloading them is a no-op.
    """
    last_date = table.last_run_id()
    new_snapshots = filter_not_null(snapshots, "copy_date")
    if last_date:
        new_snapshots = new_snapshots.filter(f"copy_date > DATE '{last_date}'")
    dates = partition_values(new_snapshots, "copy_date")
    if not last_date:
        table.replace(
            merge_consecutive_versions(get_daily_versions(new_snapshots), dates),
            run_id=max(dates, default=None),
        )
    elif dates:
        history = table.read()
        current = history.filter("is_current").drop("valid_to", "is_current")
        last_snapshot = current.withColumn("copy_date", F.to_date(F.lit(last_date)))
        daily_versions = get_daily_versions(new_snapshots).unionByName(last_snapshot)
        merged = merge_consecutive_versions(daily_versions, [last_date, *dates])
        table.replace(history.filter("NOT is_current").union(merged), run_id=max(dates))


def capture_employee_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the source's new daily employee snapshots into the history table and return it."""
    table = Warehouse(spark, target).table(HISTORY_TABLE)
    apply_daily_snapshots(table, read_source(spark, source, "employee_copies"))
    return table.read()

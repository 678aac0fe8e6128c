"""Jobs that append batches and merge change feeds into stored tables. Merges are idempotent."""

from pyspark.sql import DataFrame, SparkSession

from hourmart.functions.dates import report_month, format_timestamp
from hourmart.functions.measures import cast_decimals_to_double
from hourmart.operators import changes, dimensions, staging
from hourmart.operators.joins import counted_join, semi_join, hint_shuffle_join
from hourmart.sources.readers import read_sources
from hourmart.storage.scratch import materialize
from hourmart.storage.tables import Table, Warehouse, partition_values


def append_entries(table: Table, src_entries: DataFrame) -> None:
    """Append a batch of entries, unchanged, to a table partitioned by report month.

    Each batch adds a file to every partition it writes to. `Table.compact` merges these files.
    """
    table.append(src_entries.select("*", report_month()), partition_by="report_month")


def store_entries(table: Table, src_entries: DataFrame) -> None:
    """Initialize an entry table from a full load, partitioned by report month."""
    table.replace(
        changes.tracked_entries(src_entries).select("*", report_month()), "report_month"
    )


def merge_into_entries(table: Table, entry_changes: DataFrame) -> None:
    """Merge any subset of the change log, rewriting only the changed entries' old and new months.

    A deleted entry is kept as a tombstone so that an older, late-arriving change can't restore it.
    """
    entry_index = table.read().select("entry_id", "last_change_id", "report_month")
    change_log = changes.repartition_changes(entry_changes)
    matched = semi_join(entry_index, change_log, "entry_id", counted_join)
    newer_changes = changes.newer_changes(change_log, hint_shuffle_join(matched))
    updates = materialize(newer_changes.select("*", report_month()))

    previous_months = updates.filter("previous IS NOT NULL").select(
        "previous.report_month"
    )
    months = partition_values(
        previous_months.union(updates.select("report_month")), "report_month"
    )
    if not months:
        return
    existing = table.read_partitions(months)
    unchanged = counted_join(
        existing, updates.select("entry_id"), ["entry_id"], "left_anti"
    )
    table.replace_partitions(
        unchanged.unionByName(updates.drop("previous")), "report_month", months
    )


def current_entries(table: Table) -> DataFrame:
    """Return the table's non-deleted entries, with the `last_change_id` applied to each."""
    return table.read().filter("NOT is_deleted").drop("is_deleted", "report_month")


def upsert_into_projects(table: Table, project_changes: DataFrame) -> None:
    """Upsert any subset of the project change feed into a stored project dimension."""
    table.replace(changes.upsert_projects(table.read(), project_changes))


def merge_into_employees(table: Table, src_employees: DataFrame) -> None:
    """Expire and insert SCD Type 2 versions in a stored employee dimension in a single commit."""
    existing = table.read_or_empty(dimensions.dim_employee(src_employees))
    table.replace(changes.merge_versions(existing, src_employees))


def merge_entry_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the entry change log into the entry table, initializing the table if needed."""
    src_entries, change_log = read_sources(
        spark, source, "src_timesheet_entries", "entry_changes"
    )
    table = Warehouse(spark, target).table("entries")
    if not table.exists():
        store_entries(table, src_entries)
    merge_into_entries(table, change_log)
    return cast_decimals_to_double(current_entries(table))


def upsert_dim_project(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the project change feed into the project dimension, initializing it if needed."""
    src_projects, change_feed = read_sources(
        spark, source, "src_projects", "project_changes"
    )
    table = Warehouse(spark, target).table("dim_project")
    if not table.exists():
        table.replace(dimensions.dim_project(staging.stage_star_projects(src_projects)))
    upsert_into_projects(table, change_feed)
    return cast_decimals_to_double(table.read().drop("last_change_id", "was_repeated"))


def merge_employee_versions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the source's employee versions into the stored dimension, which may start out empty."""
    (versions,) = read_sources(spark, source, "src_employees")
    table = Warehouse(spark, target).table("dim_employee")
    merge_into_employees(table, versions)
    return table.read().withColumn("valid_to", format_timestamp("valid_to"))

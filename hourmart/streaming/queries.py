"""Entry points that run the streaming queries on the files in a source folder.

Each function processes the files that have arrived since its last run on the same `target` and
returns a snapshot of the result. With an `interval`, it keeps running until it is stopped.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from hourmart.functions.measures import cast_decimals_to_double
from hourmart.operators import dimensions
from hourmart.sources.readers import read_source, stream_source
from hourmart.sources.staged import read_staged
from hourmart.storage.tables import Warehouse
from hourmart.streaming import alerts, deadlines, landing, sessions, totals
from hourmart.streaming.runner import Sink


def stream_land_entries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest new entries exactly once into the staged, pending and quarantine tables."""
    sink = Sink(Warehouse(spark, target), interval)
    landing.land_entries(_entries(spark, source), sink).awaitTermination()
    return cast_decimals_to_double(landing.landed_entries(sink.warehouse))


def stream_fct_timesheet_monthly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the monthly fact table as entries arrive."""
    sink = Sink(Warehouse(spark, target), interval)
    employees = dimensions.dim_employee(read_staged(spark, source, "src_employees"))
    projects = dimensions.dim_project(read_staged(spark, source, "src_projects"))
    # Each batch reads all available files, so reports never see a partially processed backlog.
    entries = stream_source(
        spark, source, "src_timesheet_entries", bytes_per_batch=sys.maxsize
    )
    totals.maintain_fact(entries, employees, projects, sink).awaitTermination()
    return cast_decimals_to_double(totals.streamed_fact(sink.warehouse))


def stream_entry_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update monthly project totals from the entry change log."""
    sink = Sink(Warehouse(spark, target), interval)
    change_log = stream_source(spark, source, "entry_changes")
    src_entries = read_source(spark, source, "src_timesheet_entries")
    totals.maintain_project_totals(change_log, src_entries, sink).awaitTermination()
    return cast_decimals_to_double(totals.project_totals(sink.warehouse))


def stream_daily_hours_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise and clear alerts for employee-days with more than 24 approved hours."""
    sink = Sink(Warehouse(spark, target), interval)
    alerts.alert_on_daily_hours(_entries(spark, source), sink).awaitTermination()
    return cast_decimals_to_double(
        sink.warehouse.read(alerts.DAILY_HOURS_TABLE).drop("report_month")
    )


def stream_budget_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Raise and clear alerts for projects near or over their budget."""
    sink = Sink(Warehouse(spark, target), interval)
    projects = read_source(spark, source, "src_projects")
    alerts.alert_on_budgets(_entries(spark, source), projects, sink).awaitTermination()
    return cast_decimals_to_double(sink.warehouse.read(alerts.BUDGET_TABLE))


def stream_submission_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize incoming entries by employee and submission time."""
    sink = Sink(Warehouse(spark, target), interval)
    sessions.track_sessions(_entries(spark, source), sink).awaitTermination()
    return cast_decimals_to_double(
        sink.warehouse.read(sessions.SESSIONS_TABLE).drop("end_week")
    )


def stream_late_submissions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count total and late submissions per office over a one-week sliding window."""
    sink = Sink(Warehouse(spark, target), interval)
    projects = read_source(spark, source, "src_projects")
    totals.monitor_submissions(
        _entries(spark, source), projects, sink
    ).awaitTermination()
    return cast_decimals_to_double(totals.submission_ledger(sink.warehouse).read())


def stream_approval_deadline(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Match each submission in the change log with its approval within a week, if any."""
    sink = Sink(Warehouse(spark, target), interval)
    change_log = stream_source(spark, source, "entry_changes")
    deadlines.track_deadlines(change_log, sink).awaitTermination()
    return deadlines.tracked_deadlines(sink.warehouse)


def _entries(spark: SparkSession, source: str) -> DataFrame:
    return stream_source(spark, source, "src_timesheet_entries")

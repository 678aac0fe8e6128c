"""Sessionization of timesheet submissions by employee.

Spark's session windows emit a session only after the watermark passes it, and drop later rows.
Here the stored sessions act as the state, so an arbitrarily late entry can merge two sessions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourmart.functions.measures import HOURS_TYPE, sum_entry_measures
from hourmart.operators.joins import filter_not_null, join_summary
from hourmart.storage.scratch import cached
from hourmart.storage.tables import partition_values
from hourmart.streaming.runner import Sink

SESSIONS_TABLE = "submission_sessions"

# An inactivity gap longer than this starts a new session.
SESSION_GAP_MINUTES = 30
_SESSION_GAP_INTERVAL = f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"


def track_sessions(entries: DataFrame, sink: Sink) -> StreamingQuery:
    """Incrementally update each employee's sessions, partitioned by the week in which they end."""
    table = sink.warehouse.table(SESSIONS_TABLE)
    submissions = filter_not_null(entries, "employee_id", "created_at").select(
        "entry_id", "employee_id", "created_at", "entry_date", "hours"
    )

    def write_batch(batch: DataFrame, run_id: str) -> None:
        if table.last_run_id() != run_id:
            with cached(build_partial_sessions(batch)) as partial_sessions:
                upsert_sessions(partial_sessions, run_id)

    def upsert_sessions(partial_sessions: DataFrame, run_id: str) -> None:
        weeks = set(partition_values(partial_sessions, "end_week"))
        if weeks and table.exists():
            # Sessions that end before this cutoff are outside the gap of every partial session.
            recent_sessions = table.read().filter(
                F.col("end_week") >= F.date_sub(F.lit(min(weeks)), 7)
            )
            weeks.update(
                partition_values(
                    _find_candidate_sessions(recent_sessions, partial_sessions),
                    "end_week",
                )
            )
            partial_sessions = partial_sessions.unionByName(
                table.read_partitions(weeks)
            )
        table.replace_partitions(
            merge_sessions(partial_sessions), "end_week", weeks, run_id
        )

    return sink.start_distinct("submission_sessions", submissions, write_batch)


def build_partial_sessions(entries: DataFrame) -> DataFrame:
    """Pre-aggregate entries into one partial session per employee and gap-length time bucket.

    Entries in a bucket always share a session, and an employee has few buckets at any volume.
    """
    time_bucket = F.expr(
        f"(hour(created_at) * 60 + minute(created_at)) div {SESSION_GAP_MINUTES} AS slot"
    )
    partial_sessions = entries.groupBy(
        "employee_id", F.expr("date(created_at) AS day"), time_bucket
    ).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count("*").alias("entries"),
        *sum_entry_measures("total_hours"),
        F.min("entry_date").alias("oldest_work_date"),
    )
    return _with_end_week(partial_sessions.drop("day", "slot"))


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each employee's partial and stored sessions that overlap or are within the gap."""
    employee_window = Window.partitionBy("employee_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        employee_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        partial_sessions.withColumn(
            "after_pause",
            F.col("session_start") > max_previous_end + F.expr(_SESSION_GAP_INTERVAL),
        )
        .withColumn("session", F.count_if("after_pause").over(employee_window))
        .groupBy("employee_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("entries").alias("entries"),
            F.sum("total_hours").cast(HOURS_TYPE).alias("total_hours"),
            F.min("oldest_work_date").alias("oldest_work_date"),
        )
    )
    return _with_end_week(sessions.drop("session"))


def _find_candidate_sessions(
    sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Find sessions that may merge with `partial_sessions`, using weekly ranges per employee."""
    time_ranges = (
        partial_sessions.groupBy("employee_id", "end_week")
        .agg(
            F.min("session_start").alias("earliest"),
            F.max("session_end").alias("latest"),
        )
        .drop("end_week")
    )
    within_gap = f"session_end >= earliest - {_SESSION_GAP_INTERVAL} AND session_start <= latest + {_SESSION_GAP_INTERVAL}"
    return join_summary(
        sessions, time_ranges, ["employee_id"], "left_semi", where=within_gap
    )


def _with_end_week(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "end_week", F.trunc(F.col("session_end").cast("date"), "week")
    )

"""Streaming aggregates. Each micro-batch is aggregated into deltas that are appended to a ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourmart.functions.dates import report_month
from hourmart.functions.measures import (
    FACT_MEASURES,
    HOURS_TYPE,
    MONEY_TYPE,
    sum_entry_measures,
)
from hourmart.operators import changes, staging, star
from hourmart.operators.id_ranges import near_ids
from hourmart.operators.joins import (
    deduplicate_entries,
    filter_not_null,
    semi_join,
    join_projects,
    join_summary,
    salted_join,
)
from hourmart.storage.tables import Warehouse
from hourmart.streaming.ledger import Ledger
from hourmart.streaming.runner import Sink, append_by_id

RECEIVED_CHANGES_TABLE = "received_entry_changes"

PERIOD_DAYS = 7
LATE_AFTER_DAYS = 7


def fact_ledger(warehouse: Warehouse) -> Ledger:
    keys = [*star.FACT_GRAIN, "client_key", "office_key", "project_rows"]
    return Ledger(
        warehouse.table("fct_timesheet_ledger"), keys, FACT_MEASURES, "report_month"
    )


def streamed_fact(warehouse: Warehouse) -> DataFrame:
    """Read the streaming fact table. As in a batch build, duplicate projects fan out the totals."""
    totals = fact_ledger(warehouse).read()
    exploded = totals.withColumn(
        "project_rows", F.expr("explode(sequence(1, project_rows))")
    )
    return exploded.drop("project_rows")


def project_totals(warehouse: Warehouse) -> DataFrame:
    return _project_ledger(warehouse).read().filter("entries > 0")


def submission_ledger(warehouse: Warehouse) -> Ledger:
    measures = {
        "entries": "bigint",
        "late_entries": "bigint",
        "total_hours": HOURS_TYPE,
    }
    table = warehouse.table("office_submission_weeks")
    return Ledger(table, ["office_id", "period_start"], measures)


def maintain_fact(
    entries: DataFrame, dim_employee: DataFrame, dim_project: DataFrame, sink: Sink
) -> StreamingQuery:
    """Update the fact table incrementally. The target's reports and checks use it until a rebuild."""
    ledger = fact_ledger(sink.warehouse)
    keys = star.project_keys(dim_project)
    projects = keys.groupBy(*keys.columns).agg(F.count("*").alias("project_rows"))

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        monthly = star.monthly_version_hours(
            star.attach_employee_version(batch, dim_employee)
        )
        return join_summary(monthly, projects, ["project_key"])

    approved = staging.stage_approved_entries(entries).drop(
        "entry_id", "approved_at", "created_at"
    )
    return sink.start("live_fact", approved, ledger.add, aggregate_batch)


def maintain_project_totals(
    change_log: DataFrame, src_entries: DataFrame, sink: Sink
) -> StreamingQuery:
    """Incrementally update approved totals per project and month from the entry change log.

    A change newer than all those already received for an entry retracts its previous state and
    adds the new one. Late-arriving older changes are ignored. Each batch reads only the ID ranges
    it affects from the source entries and the previously received changes.
    """
    ledger = _project_ledger(sink.warehouse)
    received = sink.warehouse.table(RECEIVED_CHANGES_TABLE)

    def write_batch(batch: DataFrame, run_id: str) -> None:
        # Write the totals first: they are computed from the changes received before this batch.
        id_filter = near_ids(batch)
        prior_changes = received.read_or_empty(batch).filter(id_filter)
        base_entries = src_entries.filter(id_filter)
        ledger.add(
            _project_totals(_corrections(batch, prior_changes, base_entries)), run_id
        )
        append_by_id(received, batch, run_id)

    def get_latest_changes(batch: DataFrame) -> DataFrame:
        latest = batch.groupBy("entry_id").agg(
            F.max_by(F.struct("*"), "change_id").alias("change")
        )
        return latest.select("change.*")

    if not ledger.table.exists():
        base_entries = deduplicate_entries(src_entries).withColumn("sign", F.lit(1))
        ledger.add(_project_totals(base_entries), "originals")
    return sink.start("project_totals", change_log, write_batch, get_latest_changes)


def monitor_submissions(
    entries: DataFrame, projects: DataFrame, sink: Sink
) -> StreamingQuery:
    """Count total and late submissions per office over a 7-day window with a 1-day slide."""
    ledger = submission_ledger(sink.warehouse)
    submitted = filter_not_null(entries, "created_at").select(
        "entry_id",
        "project_id",
        "entry_date",
        "hours",
        F.col("created_at").cast("date").alias("day"),
    )

    def write_batch(batch: DataFrame, run_id: str) -> None:
        daily_totals = (
            join_projects(batch, projects, "office_id", how="left")
            .groupBy("office_id", "day")
            .agg(
                F.count("*").alias("entries"),
                F.count_if(F.datediff("day", "entry_date") > LATE_AFTER_DAYS).alias(
                    "late_entries"
                ),
                *sum_entry_measures("total_hours"),
            )
        )
        period_starts = F.explode(F.sequence(F.date_sub("day", PERIOD_DAYS - 1), "day"))
        ledger.add(
            ledger.add_up(daily_totals.withColumn("period_start", period_starts)),
            run_id,
        )

    return sink.start_distinct("submission_weeks", submitted, write_batch)


def _project_ledger(warehouse: Warehouse) -> Ledger:
    hour_measures = dict.fromkeys(("billable_hours", "total_hours"), HOURS_TYPE)
    measures = {"entries": "bigint", **hour_measures, "revenue_usd": MONEY_TYPE}
    table = warehouse.table("project_month_totals")
    return Ledger(table, ["project_id", "report_month"], measures, "report_month")


def _corrections(
    batch: DataFrame, prior_changes: DataFrame, src_entries: DataFrame
) -> DataFrame:
    """Return the entry states that a batch of changes adds (`sign` 1) and retracts (`sign` -1)."""
    latest_changes = changes.latest_entry_changes(
        semi_join(prior_changes, batch, "entry_id")
    )
    base_entries = changes.tracked_entries(
        semi_join(src_entries, batch, "entry_id", salted_join)
    )
    current_state = base_entries.join(
        latest_changes, "entry_id", "left_anti"
    ).unionByName(latest_changes)
    signed_states = F.stack(
        F.lit(2), F.struct(*current_state.columns), F.lit(1), "previous", F.lit(-1)
    )
    return (
        changes.newer_changes(batch, current_state)
        .select(signed_states.alias("state", "sign"))
        .select("state.*", "sign")
        .filter("NOT is_deleted")
    )


def _project_totals(signed_entries: DataFrame) -> DataFrame:
    """Aggregate approved entries by project and month, adding or retracting each by its `sign`."""
    return (
        staging.stage_approved_entries(signed_entries)
        .withColumn("hours", F.expr("if(sign < 0, -hours, hours)"))
        .groupBy("project_id", report_month())
        .agg(
            F.sum("sign").alias("entries"),
            *sum_entry_measures("billable_hours", "total_hours", "revenue_usd"),
        )
    )

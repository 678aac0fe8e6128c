"""Alerts that are raised, updated and cleared as entries arrive.

Each batch is appended to a ledger of running totals. Alerts for the affected keys are then
recomputed, which is idempotent.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourmart.functions.dates import report_month
from hourmart.functions.measures import (
    HOURS_TYPE,
    MONEY_TYPE,
    sum_entry_measures,
    sum_hours,
)
from hourmart.operators import staging
from hourmart.operators.joins import filter_not_null, join_projects
from hourmart.quality.checks import HOURS_PER_DAY
from hourmart.storage.tables import partition_values
from hourmart.streaming.ledger import Ledger
from hourmart.streaming.runner import Sink

DAILY_HOURS_TABLE = "daily_hours_alerts"
BUDGET_TABLE = "budget_alerts"

# The fraction of a project's budget at which a 'near' alert is raised.
NEAR_BUDGET_SHARE = Decimal("0.8")


def alert_on_daily_hours(entries: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain an alert for each employee-day with more than 24 approved hours."""
    day_keys = ["employee_id", "entry_date"]
    table = sink.warehouse.table(DAILY_HOURS_TABLE)
    measures = {"total_daily_hours": HOURS_TYPE, "entries": "bigint"}
    month_col = "report_month"
    ledger = Ledger(
        sink.warehouse.table("daily_hours"), [*day_keys, month_col], measures, month_col
    )
    approved_entries = filter_not_null(
        staging.stage_approved_entries(entries), *day_keys
    ).select("entry_id", *day_keys, "hours")

    def write_batch(batch: DataFrame, run_id: str) -> None:
        batch_totals = batch.groupBy(*day_keys, report_month()).agg(
            sum_hours().alias("total_daily_hours"), F.count("*").alias("entries")
        )
        ledger.add(batch_totals, run_id)
        months = partition_values(batch, report_month())
        updated_totals = ledger.add_up(
            ledger.table.read_partitions(months).join(
                batch_totals, day_keys, "left_semi"
            )
        )
        alerts = updated_totals.filter(F.col("total_daily_hours") > HOURS_PER_DAY)
        if table.exists():
            unchanged_alerts = table.read_partitions(months).join(
                updated_totals, day_keys, "left_anti"
            )
            alerts = alerts.unionByName(unchanged_alerts)
        table.replace_partitions(alerts, "report_month", months, run_id)

    return sink.start_distinct("daily_hours_alerts", approved_entries, write_batch)


def alert_on_budgets(
    entries: DataFrame, projects: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain an alert for each project whose approved revenue is 'near' or 'over' its budget."""
    table = sink.warehouse.table(BUDGET_TABLE)
    ledger = Ledger(
        sink.warehouse.table("project_revenue"),
        ["project_id"],
        {"revenue_usd": MONEY_TYPE},
    )
    billable_entries = filter_not_null(
        staging.stage_approved_entries(entries).filter("is_billable"), "project_id"
    )
    billable_entries = billable_entries.select(
        "entry_id", "project_id", "is_billable", "hours", "hourly_rate_usd"
    )
    revenue = F.col("revenue_usd")
    budget = F.col("budget_usd")
    alert_level = F.when(revenue > budget, "over").otherwise("near").alias("alert")

    def write_batch(batch: DataFrame, run_id: str) -> None:
        batch_totals = batch.groupBy("project_id").agg(
            *sum_entry_measures("revenue_usd")
        )
        ledger.add(batch_totals, run_id)
        updated_totals = ledger.add_up(
            ledger.table.read().join(batch_totals, "project_id", "left_semi")
        )
        alerts = (
            join_projects(updated_totals, projects, "project_manager_id", "budget_usd")
            .filter((budget > 0) & (revenue >= budget * F.lit(NEAR_BUDGET_SHARE)))
            .select("project_id", "project_manager_id", budget, revenue, alert_level)
        )
        unchanged_alerts = table.read_or_empty(alerts).join(
            updated_totals, "project_id", "left_anti"
        )
        table.replace(alerts.unionByName(unchanged_alerts), run_id=run_id)

    return sink.start_distinct("budget_alerts", billable_entries, write_batch)

"""Project budget and schedule reports. Inputs are staged, so all entries are approved."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions import dates
from hourmart.functions.measures import (
    divide_to_cents,
    sum_entry_measures,
    monthly_budget,
    zero_if_null,
    safe_divide,
)
from hourmart.operators import snapshot
from hourmart.operators.joins import filter_not_null, join_projects

DORMANT_AFTER_DAYS = 90


def budget_by_duration(projects: DataFrame) -> DataFrame:
    """Return each project's budget per full planned month, alongside the flat budget / 12."""
    duration_months = F.floor(F.months_between("planned_end_date", "start_date")).cast(
        "int"
    )
    return _project_plans(projects).select(
        "project_id",
        "budget_usd",
        duration_months.alias("duration_months"),
        safe_divide("budget_usd", duration_months).alias("monthly_budget_usd"),
        monthly_budget().alias("flat_monthly_budget_usd"),
    )


def spread_budget(projects: DataFrame) -> DataFrame:
    """Prorate each project's budget across its planned calendar months by day count.

    Rounding is applied to the running total, so the monthly amounts sum to the project's budget.
    """
    start = F.col("start_date")
    end = F.col("planned_end_date")
    month = F.col("report_month")
    months = dates.months_spanned(
        F.greatest(start, F.lit(dates.CALENDAR_START)),
        F.least(end, F.lit(dates.CALENDAR_END)),
    )
    project_months = (
        _project_plans(projects)
        .filter(start <= end)
        .withColumn("report_month", F.explode(months))
        .withColumns(
            {
                "all_days": F.datediff(end, start) + 1,
                "days_before": F.greatest(F.datediff(month, start), F.lit(0)),
                "days_through": F.datediff(F.least(F.last_day(month), end), start) + 1,
            }
        )
    )

    def prorate_budget(days_col: str) -> Column:
        return divide_to_cents(F.col("budget_usd") * F.col(days_col), F.col("all_days"))

    return project_months.select(
        "project_id",
        "report_month",
        F.expr("days_through - days_before AS planned_days"),
        (prorate_budget("days_through") - prorate_budget("days_before")).alias(
            "planned_usd"
        ),
    )


def snapshot_variance(
    projects: DataFrame, entries: DataFrame, months: Sequence[int]
) -> DataFrame:
    """Compare snapshot revenue with the monthly budget per office, counting each budget once."""
    reportable_totals = snapshot.join_reportable_projects(
        projects, snapshot.project_totals(entries, months)
    )
    return (
        reportable_totals.groupBy("snapshot_month", "office_id")
        .agg(
            F.count("*").alias("projects"),
            F.expr("count_if(revenue_usd > monthly_budget_usd) AS projects_over"),
            F.sum("revenue_usd").alias("revenue_usd"),
            F.sum("monthly_budget_usd").alias("budget_usd"),
        )
        .withColumn("variance_usd", F.col("revenue_usd") - F.col("budget_usd"))
    )


def allocation_variance(entries: DataFrame, allocations: DataFrame) -> DataFrame:
    """Compare each project's monthly revenue with the latest revision of its allocation."""
    latest_allocations = (
        filter_not_null(allocations, "project_id", "budget_month")
        .groupBy("project_id", dates.report_month("budget_month"))
        .agg(F.max_by("allocated_usd", "allocation_id").alias("allocated_usd"))
    )
    return (
        latest_allocations.join(
            _monthly_revenue(entries), ["project_id", "report_month"], "full"
        )
        .withColumn("revenue_usd", zero_if_null("revenue_usd"))
        .withColumn(
            "variance_usd", F.col("revenue_usd") - zero_if_null("allocated_usd")
        )
    )


def budget_burn(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Return each project's cumulative budget burn by month, flagging the first overrun."""
    running_window = Window.partitionBy("project_id").orderBy("report_month")
    cumulative_revenue = F.col("cumulative_revenue_usd")
    budget = F.col("budget_usd")
    is_over_budget = (budget > 0) & (cumulative_revenue > budget)
    return (
        join_projects(_monthly_revenue(entries), projects, "budget_usd")
        .withColumn("cumulative_revenue_usd", F.sum("revenue_usd").over(running_window))
        .withColumns(
            {
                "remaining_usd": budget - cumulative_revenue,
                "burn_share": F.when(
                    budget > 0, safe_divide(cumulative_revenue, budget)
                ),
                "first_overrun": is_over_budget
                & (F.count_if(is_over_budget).over(running_window) == 1),
            }
        )
        .drop("budget_usd")
    )


def lifecycle_summary(
    entries: DataFrame, projects: DataFrame, report_date: date
) -> DataFrame:
    """Summarize each project's activity, schedule slip and dormancy as of the report date."""
    as_of = F.lit(report_date)
    activity = (
        entries.filter(F.col("entry_date") <= as_of)
        .groupBy("project_id")
        .agg(
            F.min("entry_date").alias("first_work_date"),
            F.max("entry_date").alias("last_work_date"),
            F.count_distinct("employee_id").alias("people"),
            *sum_entry_measures("total_hours"),
        )
    )
    expected_end = F.coalesce("actual_end_date", F.greatest(as_of, "planned_end_date"))
    idle_days = F.datediff(as_of, F.coalesce("last_work_date", "start_date"))
    is_dormant = (F.col("status") == "Active") & (idle_days > DORMANT_AFTER_DAYS)
    return (
        projects.dropDuplicates(["project_id"])
        .join(activity, "project_id", "left")
        .select(
            "project_id",
            "first_work_date",
            "last_work_date",
            zero_if_null("people").alias("people"),
            zero_if_null("total_hours").alias("total_hours"),
            F.datediff(expected_end, "planned_end_date").alias("slip_days"),
            is_dormant.eqNullSafe(True).alias("dormant"),
        )
    )


def _project_plans(projects: DataFrame) -> DataFrame:
    return projects.select(
        "project_id", "budget_usd", "start_date", "planned_end_date"
    ).distinct()


def _monthly_revenue(entries: DataFrame) -> DataFrame:
    valid_entries = filter_not_null(entries, "project_id", "entry_date")
    return valid_entries.groupBy("project_id", dates.report_month()).agg(
        *sum_entry_measures("revenue_usd")
    )

"""Reports on approval lag, the approval backlog and their effect on reported revenue."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions import dates
from hourmart.functions.measures import (
    sum_entry_measures,
    zero_if_null,
    safe_divide,
    sum_hours,
)
from hourmart.operators.joins import (
    deduplicate_entries,
    filter_not_null,
    join_projects,
    join_summary,
)
from hourmart.operators.ordering import compute_order_statistics
from hourmart.storage.scratch import materialize

SECONDS_PER_HOUR = 3600

# An entry should be approved within a week of its submission.
APPROVAL_DEADLINE_HOURS = 168


def revenue_development(entries: DataFrame) -> DataFrame:
    """Break down each month's approved revenue by the months from entry date to approval."""
    lag_months = dates.month_index("approved_at") - dates.month_index("entry_date")
    month_window = Window.partitionBy("report_month")
    cumulative_revenue = F.sum("revenue_usd").over(month_window.orderBy("months_late"))
    return (
        filter_not_null(entries, "entry_date", "approved_at")
        .groupBy(
            dates.report_month(), F.greatest(lag_months, F.lit(0)).alias("months_late")
        )
        .agg(*sum_entry_measures("revenue_usd"))
        .withColumn("cumulative_revenue_usd", cumulative_revenue)
        .withColumn(
            "share_known",
            safe_divide(
                "cumulative_revenue_usd", F.sum("revenue_usd").over(month_window)
            ),
        )
    )


def approval_lag(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Return the mean, median and 90th percentile approval lag in hours per project manager."""
    group_cols = ["project_manager_id"]
    lag_seconds = F.expr("CAST(approved_at - created_at AS decimal(18,6))")
    entry_lags = deduplicate_entries(
        entries.filter("approved_at >= created_at").withColumn("seconds", lag_seconds)
    )
    lags = materialize(
        join_projects(entry_lags, projects, *group_cols).select(*group_cols, "seconds")
    )

    is_slow = F.col("seconds") > APPROVAL_DEADLINE_HOURS * SECONDS_PER_HOUR
    summary = lags.groupBy(*group_cols).agg(
        F.count("*").alias("entries"),
        F.avg(F.col("seconds").cast("double")).alias("mean"),
        F.count_if(is_slow).alias("slow_entries"),
    )
    quantile_ranks = {
        "median": lambda n: F.ceil(n / 2),
        "p90": lambda n: F.ceil(n * 9 / 10),
    }
    quantiles = compute_order_statistics(
        lags.withColumn("copies", F.lit(1)), group_cols, "seconds", quantile_ranks
    )
    lag_hours_cols = [
        safe_divide(name, F.lit(SECONDS_PER_HOUR)).alias(f"{name}_lag_hours")
        for name in ("mean", *quantile_ranks)
    ]
    return join_summary(summary, quantiles, group_cols, match_nulls=True).select(
        *group_cols, "entries", *lag_hours_cols, "slow_entries"
    )


def daily_backlog(
    src_entries: DataFrame, projects: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the entry count and hours pending approval per office at the end of each day.

    Each entry expands to just two events, entering and exiting the backlog, however long it is
    pending.
    """
    enter_date = F.greatest(F.col("created_at").cast("date"), F.lit(start_date))
    exit_date = F.when(F.col("is_approved"), F.col("approved_at").cast("date"))
    enters_backlog = F.expr("is_approved IS NOT TRUE") | (exit_date > enter_date)
    backlog_entries = deduplicate_entries(
        filter_not_null(src_entries, "created_at")
        .filter(enters_backlog)
        .withColumns({"joins_on": enter_date, "leaves_on": exit_date})
    )
    net_hours = zero_if_null(sum_hours("step > 0")) - zero_if_null(
        sum_hours("step < 0")
    )
    daily_deltas = (
        join_projects(backlog_entries, projects, "office_id")
        .selectExpr(
            "office_id",
            "hours",
            "stack(2, joins_on, 1, leaves_on, -1) AS (backlog_date, step)",
        )
        .filter(F.col("backlog_date") <= end_date)
        .groupBy("office_id", "backlog_date")
        .agg(F.sum("step").alias("entries"), net_hours.alias("hours"))
    )
    days = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias(
        "backlog_date"
    )
    date_spine = projects.select("office_id").distinct().select("office_id", days)
    running_window = Window.partitionBy("office_id").orderBy("backlog_date")
    dense_deltas = join_summary(
        date_spine, daily_deltas, date_spine.columns, "left", match_nulls=True
    )
    return dense_deltas.select(
        "office_id",
        "backlog_date",
        zero_if_null(F.sum("entries").over(running_window)).alias("waiting_entries"),
        zero_if_null(F.sum("hours").over(running_window)).alias("waiting_hours"),
    )

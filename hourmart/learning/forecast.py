"""Forecast project hours one month ahead.

The baseline extrapolates a project's recent run rate per workday over the next month. The model
fits a scaling factor for that baseline, conditioned on the days until the planned end date and the
days since the last activity.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions import dates
from hourmart.functions.measures import (
    sum_entry_measures,
    zero_if_null,
    safe_divide,
    sum_hours,
)
from hourmart.operators.joins import filter_not_null, join_projects, join_summary
from hourmart.storage.scratch import materialize

RECENT_DAYS = 14

# Bin edges for days until the planned end date and days since the last activity.
DAYS_LEFT_BIN_EDGES = (-90, -30, 0, 10, 20, 30, 45, 90)
IDLE_DAYS_BIN_EDGES = (4, 8, 15)

# Quantization step for the scaling factor, on a log-like (asinh) scale.
FACTOR_STEP = 0.01

_BIN_COLUMNS = ("days_left_band", "idle_band")


def forecast_hours(
    entries: DataFrame,
    projects: DataFrame,
    first_target: date,
    last_target: date,
    prior_weight: float = 2.0,
) -> DataFrame:
    """Predict each target month's hours for every project active in the previous month.

    Each prediction uses only entries from before its month. All months but the last are a
    backtest and include `actual_hours`. Each bin's factor is shrunk toward the global factor,
    which is shrunk toward 1, using `prior_weight` as the pseudo-count.
    """

    def shrink_factor(stats_col: str, prior: Column) -> Column:
        sample_count = zero_if_null(f"{stats_col}.examples")
        weighted_factor = sample_count * zero_if_null(f"{stats_col}.factor")
        return (weighted_factor + prior_weight * prior) / (sample_count + prior_weight)

    target_month = F.col("target_month")
    features = materialize(
        _build_monthly_features(
            entries.filter(F.col("entry_date") < last_target), projects
        )
    )
    forecasts = features.filter(target_month >= first_target)
    for name, bin_cols in ("own", _BIN_COLUMNS), ("overall", ()):
        join_keys = ["target_month", *bin_cols]
        factors = _fit_scaling_factors(features, join_keys, first_target, last_target)
        factor_stats = factors.select(
            *join_keys, F.struct("factor", "examples").alias(name)
        )
        forecasts = join_summary(
            forecasts, factor_stats, join_keys, "left", match_nulls=True
        )
    factor = shrink_factor("own", shrink_factor("overall", F.lit(1.0)))
    return forecasts.select(
        "project_id",
        "target_month",
        "previous_hours",
        F.when(target_month < last_target, F.col("next_hours")).alias("actual_hours"),
        F.greatest(F.col("paced_hours") * factor, F.lit(0.0)).alias("predicted_hours"),
    )


def _build_monthly_features(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Build month-end features per project and active month, labeled with next month's hours."""
    is_recent = f"datediff(last_day(entry_date), entry_date) < {RECENT_DAYS}"
    monthly_hours = (
        filter_not_null(entries, "project_id")
        .groupBy("project_id", dates.report_month())
        .agg(
            *sum_entry_measures("total_hours"),
            zero_if_null(sum_hours(is_recent)).alias("recent_hours"),
            F.min("entry_date").alias("first_day"),
            F.max("entry_date").alias("last_day"),
        )
    )
    month_end = F.last_day("report_month")
    target_month = F.add_months("report_month", 1)

    def compute_run_rate(hours_col: str, period_start: Column) -> Column:
        effective_start = F.greatest(period_start, F.least("start_date", "first_day"))
        return safe_divide(
            hours_col,
            F.greatest(dates.count_weekdays(effective_start, month_end), F.lit(1)),
        )

    monthly_run_rate = compute_run_rate("total_hours", F.col("report_month"))
    recent_run_rate = compute_run_rate(
        "recent_hours", F.date_sub(target_month, RECENT_DAYS)
    )
    workdays = dates.count_weekdays(target_month, F.last_day(target_month))
    project_window = Window.partitionBy("project_id").orderBy(
        dates.month_index("report_month")
    )
    return join_projects(
        monthly_hours, projects, "start_date", "planned_end_date"
    ).select(
        "project_id",
        target_month.alias("target_month"),
        F.col("total_hours").alias("previous_hours"),
        zero_if_null(
            F.max("total_hours").over(project_window.rangeBetween(1, 1))
        ).alias("next_hours"),
        ((monthly_run_rate + recent_run_rate) / 2 * workdays).alias("paced_hours"),
        _bucketize(
            F.datediff("planned_end_date", target_month), DAYS_LEFT_BIN_EDGES
        ).alias("days_left_band"),
        _bucketize(F.datediff(month_end, "last_day"), IDLE_DAYS_BIN_EDGES).alias(
            "idle_band"
        ),
    )


def _fit_scaling_factors(
    features: DataFrame, group_keys: list[str], first_target: date, last_target: date
) -> DataFrame:
    """Fit the `factor` that minimizes absolute error over earlier months for each group.

    This is the median ratio of actual to baseline hours (`paced_hours`), weighted by the baseline.
    """
    ratio = safe_divide("next_hours", "paced_hours")
    factor = F.sinh(F.rint(F.asinh(ratio) / FACTOR_STEP) * FACTOR_STEP).alias("factor")
    later_targets = dates.months_spanned(
        F.greatest(F.add_months("target_month", 1), F.lit(first_target)),
        F.lit(last_target),
    )
    window = Window.partitionBy(*group_keys)
    cumulative_share = F.sum("weight").over(window.orderBy("factor")) / F.sum(
        "weight"
    ).over(window)
    return (
        features.filter("paced_hours > 0")
        .withColumn("target_month", F.explode(later_targets))
        .groupBy(*group_keys, factor)
        .agg(F.sum("paced_hours").alias("weight"), F.count("*").alias("examples"))
        .withColumn("share", cumulative_share)
        .groupBy(*group_keys)
        .agg(
            F.expr("min(factor) FILTER (WHERE share >= 0.5) AS factor"),
            F.sum("examples").alias("examples"),
        )
    )


def _bucketize(value: Column, edges: tuple[int, ...]) -> Column:
    return sum((value >= edge).cast("int") for edge in edges)

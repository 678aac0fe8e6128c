"""Detect anomalous timesheet weeks relative to employee and team baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmart.functions.dates import week_start
from hourmart.functions.measures import zero_if_null, sum_hours
from hourmart.operators.history import attach_effective_version
from hourmart.operators.joins import (
    deduplicate_entries,
    filter_not_null,
    join_projects,
    join_summary,
)
from hourmart.operators.ordering import rank_and_accumulate
from hourmart.storage.scratch import materialize

# Weekly hour types, each mapped to the SQL predicate that selects its entries.
HOUR_TYPE_FILTERS = {
    "total_hours": "true",
    "non_billable_hours": "NOT is_billable",
    "weekend_hours": "weekday(entry_date) >= 5",
    "reversed_hours": "hours < 0",
    "backdated_hours": "datediff(date(created_at), entry_date) > 30",
    "off_project_hours": "entry_date < start_date OR entry_date > actual_end_date",
}

# Weight of the team prior, in weeks of employee history. Matters most for new team members.
TEAM_PRIOR_WEEKS = 8

# Noise floor in hours, so small deviations are not flagged even for low-variance employees.
NOISE_HOURS = 2


def aggregate_weekly_hours(
    src_entries: DataFrame, versions: DataFrame, projects: DataFrame
) -> DataFrame:
    """Sum hours by `HOUR_TYPE_FILTERS` per employee and week, with the team at its last entry."""
    deduplicated_entries = deduplicate_entries(
        filter_not_null(src_entries, "employee_id", "entry_date")
    )
    weekly_hours = (
        join_projects(
            deduplicated_entries, projects, "start_date", "actual_end_date", how="left"
        )
        .groupBy("employee_id", week_start())
        .agg(
            F.max("entry_date").alias("entry_date"),
            *(
                zero_if_null(sum_hours(condition)).cast("double").alias(name)
                for name, condition in HOUR_TYPE_FILTERS.items()
            ),
        )
    )
    return attach_effective_version(weekly_hours, versions, "team_code").drop(
        "entry_date"
    )


def detect_anomalous_weeks(weekly_hours: DataFrame, threshold: float) -> DataFrame:
    """Return weeks with a `score` of at least `threshold`, ranked within each year as `place`.

    Each hour type is compared with the employee's other weeks in the same team, shrunk toward the
    team baseline. `reason` is the hour type with the largest absolute z-score, which is reported
    as `score` along with its `observed_hours` and `expected_hours`.
    """
    week_keys = ["employee_id", "week_start", "team_code"]
    employee_keys = ["employee_id", "team_code"]
    weekly_hours = materialize(weekly_hours)
    baselines = _compute_baseline_stats(
        weekly_hours.unpivot(week_keys, list(HOUR_TYPE_FILTERS), "kind", "hours")
    )
    employee_baselines = baselines.groupBy(*employee_keys).agg(
        F.collect_list(F.struct(*baselines.drop(*employee_keys).columns)).alias(
            "habits"
        )
    )
    hours = F.coalesce(
        *(F.when(F.col("kind") == name, F.col(name)) for name in HOUR_TYPE_FILTERS)
    )
    # Force a sort-merge join: the data compresses so well that Spark would broadcast millions of rows.
    with_baselines = (
        join_summary(
            weekly_hours.hint("merge"),
            employee_baselines,
            employee_keys,
            match_nulls=True,
        )
        .select(*week_keys, *HOUR_TYPE_FILTERS, F.inline("habits"))
        .withColumn("hours", hours)
    )
    expected, variance = _expected_mean_and_variance()
    anomalies = (
        with_baselines.withColumn("expected", expected)
        .withColumn("surprise", (F.col("hours") - F.col("expected")) ** 2 / variance)
        .filter(F.col("surprise") >= threshold**2)
        .groupBy(*week_keys)
        .agg(F.max(F.struct("surprise", "kind", "hours", "expected")).alias("worst"))
        .selectExpr(
            "year(week_start) AS year",
            *week_keys,
            "sqrt(worst.surprise) AS score",
            "worst.kind AS reason",
            "worst.hours AS observed_hours",
            "worst.expected AS expected_hours",
        )
    )
    sort_order = [F.desc("score"), F.asc("employee_id"), F.asc("week_start")]
    return rank_and_accumulate(anomalies, ["year"], sort_order, "score").select(
        "place", *anomalies.columns
    )


def _compute_baseline_stats(observations: DataFrame) -> DataFrame:
    """Compute employee and team means and variances for each employee, team and hour type.

    `within` is the team's average within-employee variance; `between` is the variance of their means.
    """
    employee_stats = materialize(
        observations.groupBy("employee_id", "team_code", "kind").agg(
            F.count("*").alias("weeks"),
            F.avg("hours").alias("mean"),
            F.var_pop("hours").alias("variance"),
        )
    )
    team_stats = employee_stats.groupBy("team_code", "kind").agg(
        F.avg("mean").alias("team_mean"),
        F.avg("variance").alias("within"),
        F.var_pop("mean").alias("between"),
    )
    return join_summary(
        employee_stats, team_stats, ["team_code", "kind"], match_nulls=True
    )


def _expected_mean_and_variance() -> tuple[Column, Column]:
    """Return the baseline mean and variance used to score a week's hours."""
    hours = F.col("hours")
    num_weeks = F.col("weeks")
    mean = F.col("mean")
    # Use leave-one-out employee statistics so that an outlier cannot mask itself.
    other_hours = mean * num_weeks - hours
    variance_contribution = (hours - mean) ** 2 / F.greatest(num_weeks - 1, F.lit(1))
    other_sum_squares = num_weeks * (F.col("variance") - variance_contribution)

    total_weight = num_weeks - 1 + TEAM_PRIOR_WEEKS
    expected = (other_hours + F.col("team_mean") * TEAM_PRIOR_WEEKS) / total_weight
    within_variance = (
        F.greatest(other_sum_squares + F.col("within") * TEAM_PRIOR_WEEKS, F.lit(0.0))
        / total_weight
    )
    variance_of_mean = F.col("between") * (TEAM_PRIOR_WEEKS / total_weight) ** 2
    return expected, within_variance + variance_of_mean + NOISE_HOURS**2

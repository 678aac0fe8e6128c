"""Predict budget overruns from a project's plan and its first weeks of activity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.measures import zero_if_null, sum_revenue
from hourmart.learning.scorecard import Scorecard
from hourmart.operators.joins import join_projects, salted_join

INITIAL_PERIOD_DAYS = 28

# Default duration for projects without a valid planned duration.
TYPICAL_PLANNED_DAYS = 90

OVERRUN_MODEL = Scorecard(
    outcome="overran",
    signals={
        "opening_burn": "ln(opening_share + 0.01)",
        "projected_burn": f"ln(opening_share * planned_days / {INITIAL_PERIOD_DAYS} + 0.05)",
        "length": f"ln(planned_days / {TYPICAL_PLANNED_DAYS})",
        "size": "ln(budget_usd / 1e5)",
        "has_client": "client_id IS NOT NULL",
    },
)


def build_project_features(
    entries: DataFrame,
    projects: DataFrame,
    first_day: date,
    test_from: date,
    report_date: date,
) -> DataFrame:
    """Build features for budgeted projects whose initial period is within the reporting period.

    `split` is 'train' for projects closed before `test_from`, 'test' for other closed projects, and
    'open' for the rest, whose `overran` label is null. `opening_share` is the fraction of the
    budget consumed in the initial period.
    """
    budgeted_projects = projects.filter(
        (F.col("budget_usd") > 0)
        & F.col("start_date").between(
            first_day, F.date_sub(F.lit(report_date), INITIAL_PERIOD_DAYS)
        )
    )
    in_initial_period = f"datediff(entry_date, start_date) < {INITIAL_PERIOD_DAYS}"
    revenue = (
        join_projects(
            entries.filter("is_billable"),
            budgeted_projects,
            "start_date",
            join=salted_join,
        )
        .groupBy("project_id")
        .agg(
            sum_revenue().alias("revenue_usd"),
            sum_revenue(in_initial_period).alias("opening_usd"),
        )
    )
    is_closed = F.expr("status = 'Closed' AND actual_end_date IS NOT NULL")
    split = (
        F.when(is_closed & (F.col("actual_end_date") < test_from), "train")
        .when(is_closed, "test")
        .otherwise("open")
    )
    planned_days = F.datediff("planned_end_date", "start_date")
    return (
        budgeted_projects.dropDuplicates(["project_id"])
        .join(revenue, "project_id", "left")
        .select(
            "project_id",
            "client_id",
            "budget_usd",
            split.alias("split"),
            F.when(is_closed, zero_if_null("revenue_usd") > F.col("budget_usd")).alias(
                "overran"
            ),
            F.when(planned_days > 0, planned_days)
            .otherwise(TYPICAL_PLANNED_DAYS)
            .alias("planned_days"),
            F.expr("greatest(double(opening_usd) / budget_usd, 0) AS opening_share"),
        )
    )

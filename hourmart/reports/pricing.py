"""Billing rate distributions and rate/volume variance by role."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions.dates import quarter_start
from hourmart.functions.measures import (
    HOURS_TYPE,
    MONEY_TYPE,
    divide_to_cents,
    sum_measures,
)
from hourmart.operators.joins import filter_not_null
from hourmart.operators.star import Star, attach_employee_version

RATE_QUANTILES = {"p10_usd": 0.1, "p50_usd": 0.5, "p90_usd": 0.9}

# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def priced_entries(entries: DataFrame) -> DataFrame:
    """Return billable entries with non-null hours and hourly rate."""
    return filter_not_null(entries.filter("is_billable"), "hours", "hourly_rate_usd")


def rate_volume_variance(priced_star: Star) -> DataFrame:
    """Split each role's quarter-over-quarter revenue change into volume and rate effects.

    The volume effect is the change in hours at the previous quarter's average rate; the remainder
    is the rate effect. `priced_star` must be built from `priced_entries`.
    """
    version_totals = priced_star.fact.groupBy(
        "employee_key", quarter_start("report_month")
    ).agg(F.sum("total_hours").alias("priced_hours"), *sum_measures("revenue_usd"))
    quarterly_totals = (
        priced_star.with_attributes(version_totals, "role")
        .groupBy("role", "quarter_start")
        .agg(
            F.sum("priced_hours").cast(HOURS_TYPE).alias("priced_hours"),
            F.sum("revenue_usd").cast(MONEY_TYPE).alias("revenue_usd"),
        )
    )
    role_window = Window.partitionBy("role").orderBy("quarter_start")
    previous_quarter = F.lag(
        F.struct("quarter_start", "priced_hours", "revenue_usd")
    ).over(role_window)
    is_comparable = (
        "add_months(last.quarter_start, 3) = quarter_start AND last.priced_hours != 0"
    )
    hours_delta = F.col("priced_hours") - F.col("last.priced_hours")
    volume_effect = divide_to_cents(
        hours_delta * F.col("last.revenue_usd"), F.col("last.priced_hours")
    )
    return (
        quarterly_totals.withColumn("last", previous_quarter)
        .withColumn("last", F.when(F.expr(is_comparable), F.col("last")))
        .withColumn("change_usd", F.col("revenue_usd") - F.col("last.revenue_usd"))
        .withColumn("volume_effect_usd", volume_effect)
        .withColumn("rate_effect_usd", F.col("change_usd") - F.col("volume_effect_usd"))
        .drop("last")
    )


def rate_card(entries: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Compute approximate billing rate quantiles per role and year using bounded-size sketches."""
    billed_entries = filter_not_null(entries.filter("is_billable"), "hourly_rate_usd")
    quantiles = F.percentile_approx(
        F.col("hourly_rate_usd").cast("double"),
        list(RATE_QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return (
        attach_employee_version(billed_entries, dim_employee, "role")
        .groupBy("role", F.year("entry_date").alias("year"))
        .agg(
            F.count("*").alias("rates"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RATE_QUANTILES)
            ),
        )
    )

"""Impute hourly rates from similar engagements using a fallback hierarchy."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.operators.joins import join_summary
from hourmart.operators.ordering import count_values

ENGAGEMENT_KEYS = ("project_id", "employee_id", "role", "year")

# Join keys for each fallback level, from most to least specific.
FALLBACK_LEVELS = (
    ENGAGEMENT_KEYS,
    ("project_id", "role"),
    ("employee_id", "year"),
    ("role",),
    (),
)


def fit_rate_table(train_df: DataFrame) -> DataFrame:
    """Compute the typical `rate` for each group at each fallback `level`.

    Each engagement uses the mode of its rates, and coarser groups use the median across their
    engagements. Both statistics are robust to occasional mistyped rates.
    """
    valid_entries = _with_year(train_df.filter("hourly_rate_usd >= 0"))
    engagement_rates = (
        count_values(valid_entries, ENGAGEMENT_KEYS, "hourly_rate_usd")
        .groupBy(*ENGAGEMENT_KEYS)
        .agg(
            F.expr(
                "double(max_by(hourly_rate_usd, (copies, -hourly_rate_usd))) AS rate"
            )
        )
    )
    fallback_rates = [
        engagement_rates.groupBy(*group_keys).agg(
            F.percentile_approx("rate", 0.5, 100).alias("rate")
        )
        for group_keys in FALLBACK_LEVELS[1:]
    ]
    level_dfs = (
        df.withColumn("level", F.lit(level))
        for level, df in enumerate([engagement_rates, *fallback_rates])
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), level_dfs
    )


def predict_rates(entries: DataFrame, rate_table: DataFrame) -> DataFrame:
    """Add `predicted_rate_usd` from the most specific fallback level that matches each entry."""
    *keyed_levels, _ = FALLBACK_LEVELS
    global_rate = rate_table.filter(F.col("level") == len(keyed_levels)).first().rate
    # Look up rates once per engagement rather than once per entry.
    engagements = _with_year(entries).select(*ENGAGEMENT_KEYS).distinct()
    for level, join_keys in enumerate(keyed_levels):
        rates = rate_table.filter(F.col("level") == level).selectExpr(
            *join_keys, f"rate AS rate_{level}"
        )
        if {"project_id", "employee_id"} & set(join_keys):
            # Avoid a broadcast join: these levels grow with the company and are only small on disk.
            rates = rates.hint("merge")
        engagements = join_summary(
            engagements, rates, join_keys, "left", match_nulls=level == 0
        )
    predicted_rate = F.coalesce(
        *(f"rate_{level}" for level in range(len(keyed_levels))),
        F.lit(global_rate or 0.0),
    )
    predictions = engagements.select(
        *ENGAGEMENT_KEYS, predicted_rate.alias("predicted_rate_usd")
    )
    return join_summary(
        _with_year(entries), predictions, ENGAGEMENT_KEYS, match_nulls=True
    ).drop("year")


def _with_year(entries: DataFrame) -> DataFrame:
    return entries.withColumn("year", F.year("entry_date"))

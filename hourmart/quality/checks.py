"""Generic data quality checks. Each returns its violations, so an empty result is a pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.measures import sum_hours
from hourmart.operators.joins import anti_join, filter_not_null, salted_join

HOURS_PER_DAY = 24


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of `keys` with their `occurrences`, treating nulls as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values of `column` with their `occurrences`."""
    return check_grain(filter_not_null(df, column), [column])


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null."""
    return df.filter(F.col(column).isNull())


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return child rows whose non-null foreign key `column` has no matching `key` in the parent."""
    parent_keys = parent.select(F.col(key).alias(column))
    return anti_join(filter_not_null(child, column), parent_keys, column, salted_join)


def missing_parents(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return each orphaned foreign key as `missing_value`, with its count of `child_rows`."""
    child_counts = (
        filter_not_null(child, column)
        .groupBy(column)
        .count()
        .toDF("missing_value", "child_rows")
    )
    parent_keys = parent.select(F.col(key).alias("missing_value")).distinct()
    return child_counts.join(parent_keys, "missing_value", "left_anti")


def check_daily_hours(entries: DataFrame, limit: int = HOURS_PER_DAY) -> DataFrame:
    """Return employee-days whose `total_daily_hours` across all projects exceed `limit`."""
    daily_totals = entries.groupBy("employee_id", "entry_date").agg(
        sum_hours().alias("total_daily_hours")
    )
    return daily_totals.filter(F.col("total_daily_hours") > limit)

"""Audits that flag approved entries for review. Redelivered entries are deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions.dates import report_month
from hourmart.functions.measures import entry_revenue, zero_if_null
from hourmart.operators.joins import (
    deduplicate_entries,
    filter_not_null,
    join_projects,
    join_summary,
    salted_join,
)
from hourmart.operators.ordering import count_values, top_rows, compute_order_statistics
from hourmart.storage.scratch import materialize

# Columns compared to detect duplicate submissions. Excludes the entry id and approval flag.
ENTRY_CONTENT = (
    "project_id",
    "employee_id",
    "entry_date",
    "hours",
    "is_billable",
    "hourly_rate_usd",
)


def find_duplicate_submissions(entries: DataFrame) -> DataFrame:
    """Return entries that duplicate the content of one with a lower id and may be billed twice.

    Only entry hashes are shuffled to find a small candidate set, which is then compared in full.
    """
    content_hash = F.xxhash64(*ENTRY_CONTENT).alias("content_hash")
    hashed = entries.select("entry_id", *ENTRY_CONTENT, content_hash)
    duplicate_hashes = materialize(
        hashed.groupBy("content_hash")
        .agg(F.expr("min(entry_id) < max(entry_id) AS is_shared"))
        .filter("is_shared")
    )
    hash_matches = materialize(salted_join(hashed, duplicate_hashes, ["content_hash"]))
    candidates = materialize(deduplicate_entries(hash_matches))
    groups = candidates.groupBy(*ENTRY_CONTENT).agg(
        F.min("entry_id").alias("original_entry_id"), F.count("*").alias("group_size")
    )
    revenue_at_risk = zero_if_null(F.when(F.col("is_billable"), entry_revenue()))
    return (
        join_summary(candidates, groups, ENTRY_CONTENT, match_nulls=True)
        .filter("entry_id != original_entry_id")
        .select(
            "entry_id",
            "original_entry_id",
            "group_size",
            revenue_at_risk.alias("revenue_at_risk_usd"),
        )
    )


def rate_outliers(entries: DataFrame, factor: int = 3) -> DataFrame:
    """Find billable rates more than `factor` times above or below the employee's yearly median."""
    billable = filter_not_null(
        entries.filter("is_billable"), "employee_id", "entry_date", "hourly_rate_usd"
    )
    billable = billable.selectExpr(
        "entry_id", "employee_id", "hourly_rate_usd", "year(entry_date) AS year"
    )
    group_keys = ["employee_id", "year"]
    rate_counts = count_values(
        deduplicate_entries(billable), group_keys, "hourly_rate_usd"
    )
    median_bounds = compute_order_statistics(
        materialize(rate_counts),
        group_keys,
        "hourly_rate_usd",
        {
            "lower": lambda size: F.ceil(size / 2),
            "upper": lambda size: F.floor(size / 2) + 1,
        },
    )
    medians = median_bounds.selectExpr(
        *group_keys, "(lower + upper) * 0.5 AS median_rate_usd"
    )
    rate = F.col("hourly_rate_usd")
    median = F.col("median_rate_usd")
    return (
        salted_join(billable, materialize(medians.filter(median > 0)), group_keys)
        .filter((rate > median * factor) | (rate * factor < median))
        .drop("year")
        .distinct()
    )


def unpriced_revenue(entries: DataFrame) -> DataFrame:
    """Price billable entries with a null rate by forward-filling per employee and project."""
    partition_keys = ["project_id", "employee_id"]
    daily_keys = [*partition_keys, "entry_date"]
    billable = filter_not_null(entries.filter("is_billable"), *daily_keys)
    unpriced = deduplicate_entries(billable.filter("hourly_rate_usd IS NULL"))

    priced_id = F.when(F.col("hourly_rate_usd").isNotNull(), F.col("entry_id"))
    fill_window = Window.partitionBy(*partition_keys).orderBy("entry_date")
    imputed_rates = (
        billable.groupBy(*daily_keys)
        .agg(
            F.max(priced_id).alias("donor_entry_id"),
            F.max_by("hourly_rate_usd", priced_id).alias("assumed_rate_usd"),
            F.bool_or(priced_id.isNull()).alias("needs_donor"),
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(fill_window)
                for name in ("donor_entry_id", "assumed_rate_usd")
            }
        )
        .filter("needs_donor")
    )
    return join_summary(unpriced, imputed_rates, daily_keys).select(
        "entry_id",
        "donor_entry_id",
        "assumed_rate_usd",
        entry_revenue("assumed_rate_usd").alias("missed_revenue_usd"),
    )


def stratified_sample(
    entries: DataFrame, projects: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` billable entries per office and month, with their sampling weights.

    Entries with the lowest seeded hash of their id are selected, so the sample is independent of
    row order and partitioning.
    """
    if size < 1:
        raise ValueError(f"The sample size must be at least 1, not {size}")
    stratum_keys = ["office_id", "report_month"]
    dated_entries = filter_not_null(entries.filter("is_billable"), "entry_date")
    billable = deduplicate_entries(
        dated_entries.select("entry_id", "project_id", report_month())
    )
    stratum_sizes = (
        join_projects(
            billable.groupBy("project_id", "report_month").count(),
            projects,
            "office_id",
        )
        .groupBy(*stratum_keys)
        .agg(F.sum("count").alias("stratum_size"))
    )
    sort_keys = [F.xxhash64(F.lit(seed), "entry_id"), F.col("entry_id")]
    sampled = top_rows(
        join_projects(billable, projects, "office_id"), stratum_keys, sort_keys, size
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    return join_summary(sampled, stratum_sizes, stratum_keys, match_nulls=True).select(
        "entry_id", *stratum_keys, "stratum_size", weight.alias("weight")
    )

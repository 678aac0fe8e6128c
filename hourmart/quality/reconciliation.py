"""Reconciliations between tables that hold the same timesheet data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions import dates
from hourmart.functions.measures import (
    zero_if_null,
    sum_hours,
    sum_revenue,
    sum_measures,
)
from hourmart.operators import changes, history, snapshot
from hourmart.operators.dimensions import describe_months
from hourmart.operators.joins import (
    deduplicate_entries,
    filter_not_null,
    join_summary,
    salted_join,
)
from hourmart.operators.star import Star


def miscounted_entries(
    entries: DataFrame, versions: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return approved entries that the star fact doesn't count exactly once.

    The counts of entry copies, matching employee versions and matching projects show the cause.
    """
    entry_counts = entries.groupBy(
        "entry_id", "project_id", "employee_id", "entry_date", "hours"
    ).agg(F.count("*").alias("copies"))
    match_counts = _attach_project_count(
        history.attach_version_count(entry_counts, versions), projects
    )
    return match_counts.selectExpr(
        "entry_id",
        "hours",
        "copies",
        "version_rows",
        "project_rows",
        "copies * version_rows * project_rows AS times_counted",
    ).filter("times_counted != 1")


def reconcile_hours(
    src_entries: DataFrame, versions: DataFrame, projects: DataFrame, fact: DataFrame
) -> DataFrame:
    """Reconcile source hours with star fact hours by month, itemizing the differences.

    An action on the result fails if a month doesn't balance, for example when the fact is stale.
    """
    grouped_hours = (
        history.attach_version_count(src_entries, versions, salted_join)
        .groupBy(dates.report_month(), "project_id", "is_approved", "version_rows")
        .agg(sum_hours().alias("hours"))
    )
    extra_matches_expr = "greatest(project_rows * version_rows - 1, 0)"
    breakdown = _attach_project_count(grouped_hours, projects).selectExpr(
        "report_month",
        "hours AS source_hours",
        "if(is_approved, 0, hours) AS unapproved_hours",
        "if(is_approved AND project_rows = 0, hours, 0) AS unknown_project_hours",
        "if(is_approved AND project_rows > 0 AND version_rows = 0, hours, 0) AS no_version_hours",
        f"if(is_approved, hours * {extra_matches_expr}, 0) AS multiplied_hours",
    )
    breakdown = breakdown.unionByName(
        fact.selectExpr("report_month", "total_hours AS fact_hours"),
        allowMissingColumns=True,
    )
    is_balanced = F.expr(
        "fact_hours = source_hours - unapproved_hours - unknown_project_hours - no_version_hours"
        " + multiplied_hours"
    )
    error_message = F.concat_ws(
        " ", F.lit("The fact's hours don't balance in"), "report_month"
    )
    monthly_totals = breakdown.groupBy("report_month").agg(
        *sum_measures(*breakdown.columns[1:])
    )
    return monthly_totals.filter(F.assert_true(is_balanced, error_message).isNull())


def compare_snapshot_to_star(snapshot_df: DataFrame, star: Star) -> DataFrame:
    """Compare snapshot and star billable hours and revenue per project and employee.

    Both inputs must cover the same month.
    """
    star_df = star.with_attributes(star.fact, "employee_id").withColumnRenamed(
        "project_key", "project_id"
    )

    def select_measures(df: DataFrame, prefix: str) -> DataFrame:
        hours = zero_if_null("billable_hours").alias(f"{prefix}_hours")
        revenue = zero_if_null("revenue_usd").alias(f"{prefix}_revenue_usd")
        return df.select("project_id", "employee_id", hours, revenue)

    measure_cols = (
        "snapshot_hours",
        "star_hours",
        "snapshot_revenue_usd",
        "star_revenue_usd",
    )
    verdict_expr = """CASE
        WHEN star_hours IS NULL THEN 'snapshot_only'
        WHEN snapshot_hours IS NULL THEN 'star_only'
        WHEN snapshot_hours != star_hours THEN 'hours_differ'
        WHEN snapshot_revenue_usd != star_revenue_usd THEN 'revenue_differs'
        ELSE 'equal' END"""
    return (
        select_measures(snapshot_df, "snapshot")
        .unionByName(select_measures(star_df, "star"), allowMissingColumns=True)
        .groupBy("project_id", "employee_id")
        .agg(*(F.sum(measure).alias(measure) for measure in measure_cols))
        .withColumn("verdict", F.expr(verdict_expr))
    )


def diff_entry_sources(
    operational_entries: DataFrame, src_entries: DataFrame
) -> DataFrame:
    """Return line items whose row counts differ between staged operational and landed entries.

    The operational table has no key, so its rows are matched by content.
    """
    base_cols = ("project_id", "employee_id", "entry_date", "hours")
    flag_cols = ("is_billable", "is_approved")
    compare_cols = (*base_cols, "hourly_rate_usd", *flag_cols)
    legacy_entries = operational_entries.selectExpr(
        *base_cols,
        "hourly_rate AS hourly_rate_usd",
        *(
            f"CASE {flag} WHEN 1 THEN true WHEN 0 THEN false END AS {flag}"
            for flag in flag_cols
        ),
        "true AS is_legacy",
    )
    landed_entries = deduplicate_entries(src_entries).selectExpr(
        *compare_cols, "false AS is_legacy"
    )
    return (
        legacy_entries.unionByName(landed_entries)
        .groupBy(*compare_cols)
        .agg(
            F.expr("count_if(is_legacy) AS legacy_rows"),
            F.expr("count_if(NOT is_legacy) AS star_rows"),
        )
        .filter("legacy_rows != star_rows")
    )


def lookback_drift(
    projects: DataFrame, entries: DataFrame, months: Sequence[int], as_of: datetime
) -> DataFrame:
    """Return project-months kept by only one lookback window: from snapshot month or run time."""
    in_month_lookback = snapshot.is_reportable(
        dates.year_month_to_date("snapshot_month")
    )
    in_run_lookback = snapshot.is_reportable(dates.run_timestamp(as_of))
    closed_projects = projects.filter(F.col("status") == snapshot.CLOSED_STATUS)
    return (
        snapshot.project_totals(entries, months)
        .join(closed_projects, "project_id")
        .filter(in_month_lookback != in_run_lookback)
        .select(
            "snapshot_month",
            "project_id",
            F.when(in_month_lookback, "month").otherwise("clock").alias("kept_by"),
            "total_hours",
            "revenue_usd",
        )
    )


def change_adjustments(entries: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return project-months whose approved hours or revenue are restated by the change log."""
    value_cols = ("project_id", "entry_date", "hours", "is_billable", "hourly_rate_usd")
    latest_changes = changes.latest_entry_changes(change_log)
    # Joining to `latest_changes` could reshuffle the entries to match its much larger partitions.
    changed_ids = deduplicate_entries(filter_not_null(change_log, "change_id")).select(
        "entry_id", "change_id"
    )
    originals = (
        deduplicate_entries(entries)
        .join(changed_ids, "entry_id", "left")
        .selectExpr(*value_cols, "true AS was", "change_id IS NULL AS remains")
    )
    upserts = latest_changes.filter("is_approved AND NOT is_deleted").selectExpr(
        *value_cols, "false AS was", "true AS remains"
    )
    return (
        originals.unionByName(upserts)
        .groupBy("project_id", dates.report_month())
        .agg(
            zero_if_null(sum_hours("was")).alias("hours_before"),
            zero_if_null(sum_hours("remains")).alias("hours_after"),
            zero_if_null(sum_revenue("was AND is_billable")).alias(
                "revenue_before_usd"
            ),
            zero_if_null(sum_revenue("remains AND is_billable")).alias(
                "revenue_after_usd"
            ),
        )
        .filter(
            "hours_before != hours_after OR revenue_before_usd != revenue_after_usd"
        )
    )


def calendar_coverage(entries: DataFrame) -> DataFrame:
    """Return every month from the first entry to the last, with its entry count.

    Months where `in_calendar` is false have no matching row in the date dimension.
    """
    monthly_counts = entries.groupBy(dates.report_month()).agg(
        F.count("*").alias("entries")
    )
    bounds = monthly_counts.agg(
        F.min("report_month").alias("first"), F.max("report_month").alias("last")
    )
    months = F.explode(dates.months_spanned(F.col("first"), F.col("last"))).alias(
        "report_month"
    )
    in_calendar = F.col("report_month").between(
        dates.CALENDAR_START, dates.CALENDAR_END
    )
    calendar = join_summary(
        describe_months(bounds.select(months)),
        monthly_counts,
        ["report_month"],
        "left",
        match_nulls=True,
    )
    return calendar.withColumns(
        {"entries": zero_if_null("entries"), "in_calendar": in_calendar}
    )


def _attach_project_count(df: DataFrame, projects: DataFrame) -> DataFrame:
    counts = projects.groupBy("project_id").agg(F.count("*").alias("project_rows"))
    return join_summary(df, counts, ["project_id"], "left").fillna({"project_rows": 0})

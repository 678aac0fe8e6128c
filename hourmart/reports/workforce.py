"""Workforce reports on employment, workload and staffing.

Entries are pre-aggregated by day, week or month before any window function runs, so window
partition size is bounded by the date range regardless of how many entries an employee has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions import dates
from hourmart.functions.measures import (
    sum_entry_measures,
    zero_if_null,
    safe_divide,
    sum_measures,
)
from hourmart.functions.sketches import distinct_sketch
from hourmart.operators import history
from hourmart.operators.joins import (
    repartition_by_key,
    deduplicate_entries,
    filter_not_null,
    join_projects,
)

HOURS_PER_WORKDAY = 8
STINT_BREAK_DAYS = 14
WEEKLY_HOURS_LIMIT = 60


def utilization(
    entries: DataFrame, versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compare each employee's logged hours with capacity, for months in which they have a workday."""
    month = F.col("report_month")
    workdays = dates.count_weekdays(
        F.greatest(month, "hire_date"), F.least(F.last_day(month), "termination_date")
    )
    capacity = (
        _employed_within(versions, first_day, last_day)
        .withColumn(
            "report_month",
            F.explode(dates.months_spanned(F.col("since"), F.col("until"))),
        )
        .withColumn("capacity_hours", (workdays * HOURS_PER_WORKDAY).cast("double"))
        .filter("capacity_hours > 0")
    )
    period_start = first_day.replace(day=1)
    period_end = F.last_day(F.lit(last_day))
    is_in_period = F.col("entry_date").between(period_start, period_end)
    period_entries = entries.filter(is_in_period)
    monthly_hours = period_entries.groupBy("employee_id", dates.report_month()).agg(
        *sum_entry_measures("total_hours", "billable_hours")
    )
    return capacity.join(monthly_hours, ["employee_id", "report_month"], "left").select(
        "employee_id",
        "report_month",
        "capacity_hours",
        zero_if_null("total_hours").alias("total_hours"),
        zero_if_null("billable_hours").alias("billable_hours"),
        safe_divide(zero_if_null("billable_hours"), "capacity_hours").alias(
            "utilization"
        ),
    )


def monthly_headcount(
    versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute month-end headcount per department, with month-over-month arrivals and departures."""
    covered_months = dates.months_spanned(
        F.greatest("first_day", F.add_months(F.lit(first_day), -1)),
        F.least(F.add_months("end_day", -1), F.lit(last_day)),
    )
    candidate_versions = (
        history.with_valid_days(filter_not_null(versions, "employee_id", "valid_from"))
        .withColumn("month", F.explode(covered_months))
        .withColumn("day", F.last_day("month"))
    )
    active_employees = history.get_latest_per_group(
        candidate_versions, ["employee_id", "day"], "department", "termination_date"
    ).filter("termination_date IS NULL OR termination_date >= day")
    # Emit +1 at each month end and -1 at the next, so an unchanged membership nets to zero.
    membership_deltas = active_employees.selectExpr(
        "employee_id",
        "department",
        "stack(2, day, 1, last_day(add_months(day, 1)), -1) AS (month_end, step)",
    )
    return (
        membership_deltas.filter(
            F.col("month_end").between(first_day, F.last_day(F.lit(last_day)))
        )
        .groupBy("month_end", "department", "employee_id")
        .agg(F.sum("step").alias("change"))
        .groupBy("month_end", "department")
        .agg(
            F.expr("count_if(change >= 0) AS headcount"),
            F.expr("count_if(change > 0) AS arrivals"),
            F.expr("count_if(change < 0) AS departures"),
        )
    )


def role_transitions(versions: DataFrame) -> DataFrame:
    """Count transitions between roles, with the average tenure in the previous role."""
    employee_window = Window.partitionBy("employee_id").orderBy("start_date")
    return (
        history.collapse_version_runs(filter_not_null(versions, "role"), ["role"])
        .withColumn("to_role", F.lead("role").over(employee_window))
        .filter("to_role IS NOT NULL")
        .groupBy(F.col("role").alias("from_role"), "to_role")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("employee_id").alias("people"),
            F.avg(F.datediff("next_start", "start_date")).alias("mean_days_in_role"),
        )
    )


def staffing_stints(entries: DataFrame) -> DataFrame:
    """Sessionize entries per employee and project, splitting on gaps over `STINT_BREAK_DAYS`.

    Entries are pre-aggregated into date buckets that are too short to contain such a gap. A
    bitmask with one bit per day counts the distinct work days in each bucket.
    """
    group_cols = ["employee_id", "project_id"]
    bucket_days = STINT_BREAK_DAYS + 1
    date_bucket = F.floor(F.unix_date("entry_date") / bucket_days).alias("slot")
    day_bit = F.expr(f"shiftleft(1, pmod(unix_date(entry_date), {bucket_days}))")
    bucket_totals = (
        filter_not_null(entries, *group_cols, "entry_date")
        .groupBy(*group_cols, date_bucket)
        .agg(
            F.min("entry_date").alias("first_date"),
            F.max("entry_date").alias("last_date"),
            F.bit_count(F.bit_or(day_bit)).alias("work_days"),
            *sum_entry_measures("total_hours"),
        )
    )
    bucket_window = Window.partitionBy(*group_cols).orderBy("slot")
    gap_days = F.datediff("first_date", F.lag("last_date").over(bucket_window))
    return (
        bucket_totals.withColumn("resumes", gap_days > STINT_BREAK_DAYS)
        .withColumn("stint", F.count_if("resumes").over(bucket_window))
        .groupBy(*group_cols, "stint")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *sum_measures("work_days", "total_hours"),
        )
        .drop("stint")
    )


def missing_weeks(
    src_entries: DataFrame, versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find full weeks in the period where an employee active Monday to Friday has no entries."""
    first_monday = F.next_day(F.date_sub("since", 1), "Monday")
    last_monday = F.least(
        F.date_sub("termination_date", 4), F.date_sub(F.lit(last_day), 6)
    )
    mondays = F.sequence(first_monday, last_monday, F.expr("INTERVAL 7 DAYS"))
    week_start = F.explode(F.when(first_monday <= last_monday, mondays)).alias(
        "week_start"
    )
    expected_weeks = _employed_within(versions, first_day, last_day).select(
        "employee_id", week_start
    )
    period_entries = src_entries.filter(
        F.col("entry_date").between(first_day, last_day)
    )
    logged_weeks = period_entries.select("employee_id", dates.week_start()).distinct()
    employee_window = Window.partitionBy("employee_id").orderBy("week_start")
    is_consecutive = F.datediff(
        "week_start", F.lag("week_start").over(employee_window)
    ).eqNullSafe(7)
    days_since_gap_start = F.datediff(
        "week_start", F.max("silence_start").over(employee_window)
    )
    return (
        expected_weeks.join(logged_weeks, ["employee_id", "week_start"], "left_anti")
        .withColumn("silence_start", F.when(~is_consecutive, F.col("week_start")))
        .select(
            "employee_id",
            "week_start",
            (days_since_gap_start / 7 + 1).cast("int").alias("weeks_running"),
        )
    )


def rolling_overtime(entries: DataFrame, limit: int = WEEKLY_HOURS_LIMIT) -> DataFrame:
    """Find work days on which an employee's rolling seven-day total exceeds `limit` hours.

    Entries are repartitioned by employee into bounded-size partitions that serve both the daily
    aggregation and the rolling window. Skewed employee keys are pre-aggregated by day.
    """
    group_cols = ["employee_id", "entry_date"]
    rolling_window = (
        Window.partitionBy("employee_id")
        .orderBy(F.unix_date("entry_date"))
        .rangeBetween(-6, 0)
    )

    def sum_daily_hours(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*group_cols)
            .agg(*sum_entry_measures("total_hours"))
            .toDF(*group_cols, "hours")
        )

    valid_entries = filter_not_null(entries, *group_cols)
    logged_hours = deduplicate_entries(valid_entries).select(*group_cols, "hours")
    return (
        sum_daily_hours(
            repartition_by_key(
                logged_hours, "employee_id", sum_daily_hours, sized_for=valid_entries
            )
        )
        .select(
            *group_cols,
            F.sum("hours").over(rolling_window).alias("week_hours"),
            F.count("*").over(rolling_window).alias("days_worked"),
        )
        .filter(F.col("week_hours") > limit)
    )


def staff_sketches(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Build a `staff` HLL sketch per office and month, mergeable across offices and months."""
    monthly_assignments = (
        filter_not_null(entries, "employee_id", "entry_date")
        .select("project_id", "employee_id", dates.report_month())
        .distinct()
    )
    return (
        join_projects(monthly_assignments, projects, "office_id")
        .groupBy("office_id", "report_month")
        .agg(distinct_sketch("employee_id").alias("staff"))
    )


def distinct_staff(sketches: DataFrame) -> DataFrame:
    """Estimate distinct employees per office for each month and its trailing 12-month window."""
    trailing_year_window = (
        Window.partitionBy("office_id")
        .orderBy(dates.month_index("report_month"))
        .rangeBetween(-11, 0)
    )
    return sketches.select(
        "office_id",
        "report_month",
        F.hll_sketch_estimate("staff").alias("month_people"),
        F.hll_sketch_estimate(
            F.hll_union_agg("staff").over(trailing_year_window)
        ).alias("trailing_year_people"),
    )


def _employed_within(versions: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return hired employees' employment dates, with `since` and `until` clamped to the period."""
    return filter_not_null(
        history.get_employment_dates(versions), "hire_date"
    ).withColumns(
        {
            "since": F.greatest("hire_date", F.lit(first_day)),
            "until": F.least("termination_date", F.lit(last_day)),
        }
    )

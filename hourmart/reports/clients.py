"""Client revenue trend, concentration and retention reports. Inputs are star fact tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions import dates
from hourmart.functions.measures import safe_divide, sum_measures
from hourmart.operators.joins import filter_not_null
from hourmart.operators.ordering import rank_and_accumulate


def revenue_trend(fact: DataFrame) -> DataFrame:
    """Return each client's monthly revenue from first to last active month, zero-filling gaps."""
    month = F.col("report_month")
    fact_in_calendar = fact.filter(
        month.between(dates.CALENDAR_START, dates.CALENDAR_END)
    )
    client_window = Window.partitionBy("client_id").orderBy("report_month")
    # Fill gaps by exploding each active month into itself and the inactive months that follow it.
    gap_end = F.coalesce(F.add_months(F.lead(month).over(client_window), -1), month)
    gap_filled = (
        _client_revenue(fact_in_calendar, month)
        .select(
            "client_id",
            "revenue_usd",
            dates.months_spanned(month, gap_end).alias("span"),
        )
        .selectExpr(
            "client_id",
            "revenue_usd",
            "posexplode(span) AS (idle_months, report_month)",
        )
        .selectExpr(
            "client_id",
            "report_month",
            "if(idle_months = 0, revenue_usd, 0) AS revenue_usd",
        )
    )
    return gap_filled.withColumns(
        {
            "previous_month_usd": F.lag("revenue_usd").over(client_window),
            "previous_year_usd": F.lag("revenue_usd", 12).over(client_window),
            "trailing_year_usd": F.sum("revenue_usd").over(
                client_window.rowsBetween(-11, 0)
            ),
        }
    )


def concentration(fact: DataFrame) -> DataFrame:
    """Rank clients with positive revenue per year, with individual and cumulative revenue share."""
    annual_revenue = _client_revenue(fact, F.year("report_month").alias("year")).filter(
        "revenue_usd > 0"
    )
    order_by = [F.desc("revenue_usd"), F.asc("client_id")]
    return rank_and_accumulate(
        annual_revenue, ["year"], order_by, "revenue_usd"
    ).select(
        "year",
        "client_id",
        "revenue_usd",
        "place",
        safe_divide("revenue_usd", "group_total").alias("revenue_share"),
        safe_divide("running_total", "group_total").alias("cumulative_share"),
    )


def cohort_retention(billable_fact: DataFrame) -> DataFrame:
    """Return active clients, retention and revenue by quarter for each quarterly client cohort.

    The fact must be built from billable entries only, because any row marks its client as active.
    """
    client_quarters = _client_revenue(
        billable_fact, dates.quarter_start("report_month")
    ).withColumn(
        "cohort_start", F.min("quarter_start").over(Window.partitionBy("client_id"))
    )
    months_since = dates.month_index("quarter_start") - dates.month_index(
        "cohort_start"
    )
    quarters_since = (months_since / 3).cast("int").alias("quarters_since")
    cohorts = client_quarters.groupBy("cohort_start", quarters_since).agg(
        F.count("*").alias("active_clients"), *sum_measures("revenue_usd")
    )
    cohort_size = F.first("active_clients").over(
        Window.partitionBy("cohort_start").orderBy("quarters_since")
    )
    return cohorts.select(
        "cohort_start",
        "quarters_since",
        "active_clients",
        safe_divide("active_clients", cohort_size).alias("retention"),
        "revenue_usd",
    )


def _client_revenue(fact: DataFrame, period: Column) -> DataFrame:
    client_id = F.col("client_key").alias("client_id")
    return (
        filter_not_null(fact, "client_key")
        .groupBy(client_id, period)
        .agg(*sum_measures("revenue_usd"))
    )

"""Dashboard aggregations of the star schema by client, manager, office, role and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmart.functions import dates
from hourmart.functions.measures import (
    FACT_MEASURES,
    zero_if_null,
    safe_divide,
    sum_measures,
)
from hourmart.operators import history
from hourmart.operators.joins import filter_not_null, join_summary
from hourmart.operators.ordering import top_rows
from hourmart.operators.star import Star, slice_star

WORK_MEASURES = ("billable_hours", "total_hours", "revenue_usd")


def dashboard_cube(star: Star) -> DataFrame:
    """Build a cube of the fact measures over client, manager, office and month.

    `rolled_up` is the grouping ID, with one bit per rolled-up column (8, 4, 2, 1 in that order),
    which distinguishes subtotals from actual nulls. The data is pre-aggregated to the cube's
    finest grain before it is expanded into the 16 grouping sets.
    """
    base_totals = slice_star(
        star, "client_key", "project_manager_id", "office_key", "report_month"
    )
    cube_cols = ("client_id", "project_manager_id", "office_id", "report_month")
    return (
        base_totals.toDF(*cube_cols, *FACT_MEASURES)
        .cube(*cube_cols)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sum_measures(*FACT_MEASURES),
        )
        .select("rolled_up", *cube_cols, *FACT_MEASURES)
    )


def role_team_months(star: Star) -> DataFrame:
    """Aggregate monthly hours and revenue by department, role and team as of the entry date."""
    version_totals = slice_star(star, "employee_key", "report_month")
    return (
        star.with_attributes(version_totals, "employee_id", *history.ASSIGNMENT)
        .groupBy("report_month", *history.ASSIGNMENT)
        .agg(
            F.count_distinct("employee_id").alias("people"),
            *sum_measures(*WORK_MEASURES),
        )
        .withColumn("effective_rate_usd", safe_divide("revenue_usd", "billable_hours"))
    )


def role_attribution_shift(star: Star) -> DataFrame:
    """Aggregate hours and revenue by point-in-time role and current role."""
    version_totals = star.with_attributes(
        slice_star(star, "employee_key"), "employee_id", "role"
    )
    current_roles = _get_current_attribute(star, "role").withColumnRenamed(
        "role", "latest_role"
    )
    return (
        join_summary(version_totals, current_roles, ["employee_id"])
        .groupBy(F.col("role").alias("role_at_work"), "latest_role")
        .agg(
            F.count_distinct("employee_id").alias("people"),
            *sum_measures(*WORK_MEASURES),
        )
    )


def manager_portfolio(star: Star) -> DataFrame:
    """Summarize projects, clients, employees, hours and revenue per manager and year.

    The manager's name is joined last, from their latest version only, to avoid join fan-out.
    """
    yearly_totals = star.fact.groupBy(
        "project_key",
        "client_key",
        "employee_key",
        F.year("report_month").alias("year"),
    ).agg(*sum_measures(*WORK_MEASURES))
    count_cols = {
        "projects": "project_key",
        "client_count": "client_key",
        "people": "employee_id",
    }
    portfolios = (
        star.with_attributes(yearly_totals, "employee_id", "project_manager_id")
        .groupBy("project_manager_id", "year")
        .agg(
            *(F.count_distinct(key).alias(name) for name, key in count_cols.items()),
            *sum_measures(*WORK_MEASURES),
        )
    )
    manager_names = _get_current_attribute(star, "full_name").toDF(
        "project_manager_id", "manager_name"
    )
    return portfolios.join(manager_names, "project_manager_id", "left").select(
        "project_manager_id", "year", "manager_name", *count_cols, *WORK_MEASURES
    )


def office_calendar(star: Star) -> DataFrame:
    """Return a row per office and calendar month, with quarter-to-date and year-to-date revenue."""
    calendar_months = dates.months_spanned(
        F.lit(dates.CALENDAR_START), F.lit(dates.CALENDAR_END)
    )
    offices = (
        filter_not_null(star.dim_project, "office_id").select("office_id").distinct()
    )
    monthly_totals = slice_star(star, "office_key", "report_month").withColumnRenamed(
        "office_key", "office_id"
    )
    office_months = (
        offices.withColumn("report_month", F.explode(calendar_months))
        .join(monthly_totals, ["office_id", "report_month"], "left")
        .select(
            "office_id",
            "report_month",
            *(zero_if_null(name).alias(name) for name in WORK_MEASURES),
        )
    )
    year = F.year("report_month")
    quarter = F.quarter("report_month")
    qtd_window = Window.partitionBy("office_id", year, quarter).orderBy("report_month")
    ytd_window = Window.partitionBy("office_id", year).orderBy("report_month")
    return office_months.withColumns(
        {
            "quarter_to_date_usd": F.sum("revenue_usd").over(qtd_window),
            "year_to_date_usd": F.sum("revenue_usd").over(ytd_window),
        }
    )


def industry_revenue_by_quarter(
    fact: DataFrame, clients: DataFrame, offices: DataFrame
) -> DataFrame:
    """Aggregate revenue by client industry, office region and year, pivoted by quarter."""
    quarter = F.quarter("report_month")
    revenue_exprs = {
        f"q{quarter_num}_usd": F.when(quarter == quarter_num, F.col("revenue_usd"))
        for quarter_num in (1, 2, 3, 4)
    }
    revenue_exprs["year_usd"] = F.col("revenue_usd")
    return (
        fact.groupBy("client_key", "office_key", F.year("report_month").alias("year"))
        .agg(*(F.sum(expr).alias(name) for name, expr in revenue_exprs.items()))
        .join(
            clients.selectExpr("client_id AS client_key", "industry"),
            "client_key",
            "left",
        )
        .join(
            offices.selectExpr("office_id AS office_key", "region_name"),
            "office_key",
            "left",
        )
        .groupBy("industry", "region_name", "year")
        .agg(*sum_measures(*revenue_exprs))
    )


def top_projects_per_office(fact: DataFrame, top_n: int) -> DataFrame:
    """Return the top projects by revenue per office and quarter, with their revenue share."""
    group_cols = ["office_id", "quarter_start"]
    project_revenue = fact.groupBy(
        F.col("office_key").alias("office_id"),
        dates.quarter_start("report_month"),
        F.col("project_key").alias("project_id"),
    ).agg(*sum_measures("revenue_usd"))
    office_revenue = project_revenue.groupBy(*group_cols).agg(
        F.sum("revenue_usd").alias("office_usd")
    )
    top_projects = top_rows(
        project_revenue, group_cols, [F.desc("revenue_usd"), F.asc("project_id")], top_n
    )
    office_share = safe_divide("revenue_usd", "office_usd").alias("office_share")
    return join_summary(
        top_projects, office_revenue, group_cols, match_nulls=True
    ).select(*group_cols, "place", "project_id", "revenue_usd", office_share)


def office_extracts(star: Star) -> DataFrame:
    """Return monthly hours and revenue per project, with its office, code and name."""
    monthly_totals = slice_star(star, "project_key", "report_month")
    enriched = star.with_attributes(
        monthly_totals, "office_id", "project_id", "project_code", "project_name"
    )
    return enriched.select(
        "office_id",
        "project_id",
        "report_month",
        "project_code",
        "project_name",
        *WORK_MEASURES,
    )


def _get_current_attribute(star: Star, attribute: str) -> DataFrame:
    versions = star.dim_employee.withColumnRenamed(
        "employee_key", "employee_version_id"
    )
    return history.latest_versions(versions, attribute)

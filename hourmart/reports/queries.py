"""Entry points that run each report against a source.

When `star` is given, a report reads the star schema published in that directory instead of
deriving it from the source entries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hourmart.defaults import REPORT_START_DATE, REPORT_DATE, REPORT_MONTHS
from hourmart.functions.measures import cast_decimals_to_double
from hourmart.operators import dimensions
from hourmart.operators.star import FACT_GRAIN, PROJECT_GRAIN, Star, slice_star
from hourmart.plans.build import FACT_TABLE, build, published_star, read_build_sources
from hourmart.plans.marts import fill_stub_dimensions
from hourmart.reports import approvals, budgets, clients, dashboards, pricing, workforce
from hourmart.sources.readers import read_source, read_sources
from hourmart.sources.schemas import STAR_SOURCES
from hourmart.sources.staged import read_approved, read_staged
from hourmart.storage.tables import FileFormat, Warehouse

NAMED_QUARTERS = (
    "year",
    "quarter_name",
    "client_key",
    "client_name",
    "office_key",
    "office_name",
)

# CSV with RFC 4180 quoting, preserving surrounding whitespace and embedded line breaks.
EXTRACT_FORMAT = FileFormat(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def slice_work(
    spark: SparkSession,
    source: str,
    by: Sequence[str] = ("project_manager_id", "role", "report_month"),
    star: str | None = None,
) -> DataFrame:
    """Aggregate hours and revenue by any columns of the fact table or its five dimensions."""
    return cast_decimals_to_double(slice_star(_load_star(spark, source, star), *by))


def slice_named_dimensions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    by: Sequence[str] = NAMED_QUARTERS,
) -> DataFrame:
    """Populate client and office names and aggregate the star schema, building it if missing."""
    warehouse = Warehouse(spark, target)
    if not warehouse.table(FACT_TABLE).exists():
        build(
            read_build_sources(spark, source, star_only=True),
            warehouse,
            session_views=False,
        )
    fill_stub_dimensions(spark, source, warehouse.root)
    return cast_decimals_to_double(slice_star(published_star(warehouse), *by))


def dashboard_cube(
    spark: SparkSession, source: str, target: str | None = None, star: str | None = None
) -> DataFrame:
    """Publish a cube of hours and revenue over client, project manager, office and month."""
    cube = dashboards.dashboard_cube(_load_star(spark, source, star, PROJECT_GRAIN))
    return cast_decimals_to_double(
        Warehouse(spark, target).publish("dashboard_cube", cube, "rolled_up")
    )


def slice_role_team(
    spark: SparkSession, source: str, star: str | None = None
) -> DataFrame:
    """Aggregate monthly hours and revenue by department, role and team as of the entry date."""
    return cast_decimals_to_double(
        dashboards.role_team_months(_load_star(spark, source, star))
    )


def role_attribution_shift(
    spark: SparkSession, source: str, star: str | None = None
) -> DataFrame:
    """Compare hours and revenue attribution between point-in-time and current roles."""
    return cast_decimals_to_double(
        dashboards.role_attribution_shift(_load_star(spark, source, star))
    )


def manager_portfolio(
    spark: SparkSession, source: str, star: str | None = None
) -> DataFrame:
    """Summarize each project manager's yearly portfolio, including the manager's name."""
    return cast_decimals_to_double(
        dashboards.manager_portfolio(_load_star(spark, source, star))
    )


def office_calendar_report(
    spark: SparkSession, source: str, star: str | None = None
) -> DataFrame:
    """Return a row per office and calendar month, with quarter-to-date and year-to-date revenue."""
    return cast_decimals_to_double(
        dashboards.office_calendar(_load_star(spark, source, star, PROJECT_GRAIN))
    )


def industry_revenue_by_quarter(
    spark: SparkSession, source: str, star: str | None = None
) -> DataFrame:
    """Aggregate revenue by client industry, office region and year, pivoted by quarter."""
    fact = _load_star(spark, source, star, PROJECT_GRAIN).fact
    master_tables = read_sources(spark, source, "src_clients", "src_offices")
    return cast_decimals_to_double(
        dashboards.industry_revenue_by_quarter(fact, *master_tables)
    )


def top_projects_per_office(
    spark: SparkSession, source: str, count: int = 5, star: str | None = None
) -> DataFrame:
    """Return the top `count` projects by revenue per office and quarter."""
    fact = _load_star(spark, source, star, PROJECT_GRAIN).fact
    return cast_decimals_to_double(dashboards.top_projects_per_office(fact, count))


def export_office_extracts(
    spark: SparkSession, source: str, target: str | None = None, star: str | None = None
) -> DataFrame:
    """Publish monthly project hours and revenue as CSV files partitioned by office.

    Each export writes to new directories, so it never includes stale files from an earlier export.
    Partitions are named `office=<id>`, or `office=none` for projects without an office.
    """
    extracts = dashboards.office_extracts(
        _load_star(spark, source, star, PROJECT_GRAIN)
    )
    table = Warehouse(spark, target).table("office_extracts", EXTRACT_FORMAT)
    partition_expr = "coalesce(string(office_id), 'none') AS office"
    table.replace(extracts.selectExpr("*", partition_expr), partition_by="office")
    return cast_decimals_to_double(table.read().drop("office"))


def client_revenue_trend(
    spark: SparkSession, source: str, star: str | None = None
) -> DataFrame:
    """Compare monthly client revenue with prior-month, prior-year and trailing-year revenue."""
    return cast_decimals_to_double(
        clients.revenue_trend(_load_star(spark, source, star, PROJECT_GRAIN).fact)
    )


def client_concentration(
    spark: SparkSession, source: str, star: str | None = None
) -> DataFrame:
    """Rank all clients by yearly revenue, with their cumulative revenue share."""
    return cast_decimals_to_double(
        clients.concentration(_load_star(spark, source, star, PROJECT_GRAIN).fact)
    )


def client_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute retention and revenue for each quarterly cohort of new clients."""
    entries, versions, projects = read_sources(spark, source, *STAR_SOURCES)
    billable_star = Star.derive(
        entries.filter("is_billable"), versions, projects, PROJECT_GRAIN
    )
    return cast_decimals_to_double(clients.cohort_retention(billable_star.fact))


def rate_volume_variance(spark: SparkSession, source: str) -> DataFrame:
    """Split each role's quarter-over-quarter revenue change into volume and rate effects."""
    entries, versions, projects = read_sources(spark, source, *STAR_SOURCES)
    priced_star = Star.derive(pricing.priced_entries(entries), versions, projects)
    return cast_decimals_to_double(pricing.rate_volume_variance(priced_star))


def approx_rate_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate billing rate quantiles per role and year."""
    employees = dimensions.dim_employee(read_staged(spark, source, "src_employees"))
    return pricing.rate_card(read_approved(spark, source), employees)


def budget_by_duration(spark: SparkSession, source: str) -> DataFrame:
    """Prorate each project's budget over its planned duration."""
    return cast_decimals_to_double(
        budgets.budget_by_duration(read_staged(spark, source, "src_projects"))
    )


def spread_budget_over_months(spark: SparkSession, source: str) -> DataFrame:
    """Allocate each project's budget to its planned months, weighted by calendar days."""
    return cast_decimals_to_double(
        budgets.spread_budget(read_staged(spark, source, "src_projects"))
    )


def snapshot_budget_variance(
    spark: SparkSession, source: str, months: Sequence[int] = REPORT_MONTHS
) -> DataFrame:
    """Compare snapshot revenue with the prorated budget per office and month."""
    projects = read_staged(spark, source, "projects")
    entries = read_staged(spark, source, "timesheet_entries")
    return cast_decimals_to_double(budgets.snapshot_variance(projects, entries, months))


def allocation_variance(spark: SparkSession, source: str) -> DataFrame:
    """Compare each project's monthly revenue with its budget allocation."""
    allocations = read_source(spark, source, "src_budget_allocations")
    return cast_decimals_to_double(
        budgets.allocation_variance(read_approved(spark, source), allocations)
    )


def project_budget_burn(spark: SparkSession, source: str) -> DataFrame:
    """Compute each project's cumulative budget burn by month."""
    projects = read_staged(spark, source, "src_projects")
    return cast_decimals_to_double(
        budgets.budget_burn(read_approved(spark, source), projects)
    )


def project_lifecycle_summary(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Summarize each project's lifecycle to date, including schedule slippage and dormancy."""
    projects = read_source(spark, source, "src_projects")
    return cast_decimals_to_double(
        budgets.lifecycle_summary(read_approved(spark, source), projects, report_date)
    )


def revenue_development(spark: SparkSession, source: str) -> DataFrame:
    """Track how each month's revenue accumulates as late approvals arrive."""
    return cast_decimals_to_double(
        approvals.revenue_development(read_approved(spark, source))
    )


def approval_lag(spark: SparkSession, source: str) -> DataFrame:
    """Compute timesheet approval lag per project manager."""
    projects = read_source(spark, source, "src_projects")
    return approvals.approval_lag(read_approved(spark, source), projects)


def approval_backlog_daily(
    spark: SparkSession,
    source: str,
    first_day: date = REPORT_START_DATE,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Compute each office's end-of-day backlog of entries pending approval."""
    entries, projects = read_sources(
        spark, source, "src_timesheet_entries", "src_projects"
    )
    return cast_decimals_to_double(
        approvals.daily_backlog(entries, projects, first_day, last_day)
    )


def employee_utilization(
    spark: SparkSession,
    source: str,
    first_day: date = REPORT_START_DATE,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Compute each employee's monthly utilization as billable hours divided by capacity."""
    entries = read_approved(spark, source)
    versions = read_source(spark, source, "src_employees")
    return cast_decimals_to_double(
        workforce.utilization(entries, versions, first_day, last_day)
    )


def monthly_headcount(
    spark: SparkSession,
    source: str,
    first_day: date = REPORT_START_DATE,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Compute month-end headcount, arrivals and departures per department."""
    versions = read_source(spark, source, "src_employees")
    return workforce.monthly_headcount(versions, first_day, last_day)


def role_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count transitions between roles, with the average tenure in the previous role."""
    return workforce.role_transitions(read_source(spark, source, "src_employees"))


def staffing_stints(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize approved entries into continuous stints per employee and project."""
    return cast_decimals_to_double(
        workforce.staffing_stints(read_approved(spark, source))
    )


def missing_timesheet_weeks(
    spark: SparkSession,
    source: str,
    first_day: date = REPORT_START_DATE,
    last_day: date = REPORT_DATE,
) -> DataFrame:
    """Find weeks in which an active employee has no timesheet entries."""
    entries, versions = read_sources(
        spark, source, "src_timesheet_entries", "src_employees"
    )
    return workforce.missing_weeks(entries, versions, first_day, last_day)


def rolling_overtime(
    spark: SparkSession, source: str, limit: int = workforce.WEEKLY_HOURS_LIMIT
) -> DataFrame:
    """Find employees who logged more than `limit` hours in any rolling seven-day window."""
    return cast_decimals_to_double(
        workforce.rolling_overtime(read_approved(spark, source), limit)
    )


def approx_distinct_staff(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish HLL sketches per office and month, then estimate distinct employees from them."""
    projects = read_source(spark, source, "src_projects")
    sketches = workforce.staff_sketches(read_approved(spark, source), projects)
    return workforce.distinct_staff(
        Warehouse(spark, target).publish("staff_sketches", sketches)
    )


def _load_star(
    spark: SparkSession,
    source: str,
    published: str | None,
    grain: Sequence[str] = FACT_GRAIN,
) -> Star:
    if published:
        return published_star(Warehouse(spark, published))
    return Star.derive(*read_sources(spark, source, *STAR_SOURCES), grain)

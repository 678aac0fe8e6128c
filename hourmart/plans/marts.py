"""Jobs that build and publish a single table directly from the sources."""

from pyspark.sql import DataFrame, SparkSession

from hourmart.functions.dates import format_timestamp
from hourmart.functions.measures import cast_decimals_to_double, sum_measures
from hourmart.operators import complete_fact, dimensions, snapshot, staging
from hourmart.operators.star import Star
from hourmart.session import run_concurrently
from hourmart.sources.readers import read_sources
from hourmart.sources.schemas import SNAPSHOT_SOURCES, STAR_SOURCES
from hourmart.storage.tables import Warehouse


class UnbalancedLoadError(RuntimeError):
    """Raised before publishing a load that would drop or duplicate entries."""


def staged_snapshot_sources(spark: SparkSession, source: str) -> tuple[DataFrame, ...]:
    """Read, validate and stage the operational projects, entries and employees."""
    projects, entries, employees = read_sources(spark, source, *SNAPSHOT_SOURCES)
    return (
        staging.stage_projects(projects),
        staging.stage_entries(entries),
        staging.stage_employees(employees),
    )


def publish_star_fact(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the star fact table, partitioned by month, and return it with exact decimals."""
    fact = Star.derive(*read_sources(spark, source, *STAR_SOURCES)).fact
    return Warehouse(spark, target).publish(
        "fct_timesheet_monthly", fact, "report_month"
    )


def fct_project_monthly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    snapshot_month: int = snapshot.DEFAULT_SNAPSHOT_MONTH,
) -> DataFrame:
    """Publish one month's hours, revenue and prorated budget per project and employee."""
    df = snapshot.fct_project_monthly(
        *staged_snapshot_sources(spark, source), snapshot_month
    )
    return cast_decimals_to_double(
        Warehouse(spark, target).publish("fct_project_monthly", df)
    )


def fct_timesheet_monthly(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish hours and revenue per project, employee version and month over all history."""
    return cast_decimals_to_double(publish_star_fact(spark, source, target))


def dim_project(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the project dimension."""
    df = dimensions.dim_project(_staged_projects(spark, source))
    return cast_decimals_to_double(Warehouse(spark, target).publish("dim_project", df))


def dim_employee(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the employee dimension.

    `valid_to` is stored as a timestamp but returned as a string, because pandas can't represent
    the year 9999.
    """
    (versions,) = read_sources(spark, source, "src_employees")
    df = dimensions.dim_employee(staging.stage_employee_versions(versions))
    published = Warehouse(spark, target).publish("dim_employee", df)
    return published.withColumn("valid_to", format_timestamp("valid_to"))


def dim_client(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the stub client dimension."""
    df = dimensions.dim_client(_staged_projects(spark, source))
    return Warehouse(spark, target).publish("dim_client", df)


def dim_office(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the stub office dimension."""
    df = dimensions.dim_office(_staged_projects(spark, source))
    return Warehouse(spark, target).publish("dim_office", df)


def fill_stub_dimensions(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the client and office dimensions enriched with master data and return their union."""
    projects, clients, offices = read_sources(
        spark, source, "src_projects", "src_clients", "src_offices"
    )
    warehouse = Warehouse(spark, target)
    master_sources = {
        "client": (clients, "industry"),
        "office": (offices, "region_name"),
    }

    def publish_dimension(dimension: str) -> DataFrame:
        master_data, category_column = master_sources[dimension]
        df = dimensions.build_enriched_dimension(projects, master_data, dimension)
        return warehouse.publish(f"dim_{dimension}", df).selectExpr(
            f"'{dimension}' AS dimension",
            f"{dimension}_key AS member_key",
            f"{dimension}_name AS member_name",
            f"{category_column} AS category",
            "in_master",
            "projects",
        )

    enriched_clients, enriched_offices = run_concurrently(
        spark, publish_dimension, master_sources
    )
    return enriched_clients.unionByName(enriched_offices)


def fact_with_unknown_members(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a fact table that counts each approved entry once, quarantining unassignable ones.

    Both tables are written first and published only if their combined entry count matches the
    source (write-audit-publish).
    """
    src_entries, versions, projects = read_sources(spark, source, *STAR_SOURCES)
    entries = staging.stage_approved_entries(src_entries)
    warehouse = Warehouse(spark, target)
    fact = warehouse.table("fct_timesheet_complete")
    quarantine = warehouse.table("unplaceable_entries")

    monthly_totals = complete_fact.complete_fact(entries, versions, projects)
    with (
        fact.replacing(monthly_totals, "report_month") as pending_fact,
        quarantine.replacing(
            complete_fact.unplaceable_entries(entries)
        ) as pending_quarantine,
    ):
        _validate_entry_counts(entries, pending_fact, pending_quarantine)
    return cast_decimals_to_double(fact.read())


def _validate_entry_counts(
    entries: DataFrame, fact: DataFrame, quarantine: DataFrame
) -> None:
    signed_counts = (
        fact.select("entries")
        .union(quarantine.selectExpr("1L"))
        .union(entries.select("entry_id").distinct().selectExpr("-1L"))
    )
    count_diff = signed_counts.agg(*sum_measures("entries")).first().entries
    if count_diff:
        raise UnbalancedLoadError(
            f"The fact and quarantine are off by {count_diff:+} entries"
        )


def _staged_projects(spark: SparkSession, source: str) -> DataFrame:
    return staging.stage_star_projects(*read_sources(spark, source, "src_projects"))

"""Build the star schema's five dimensions from staged tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.functions import dates
from hourmart.operators.joins import filter_not_null


def dim_project(projects: DataFrame) -> DataFrame:
    """Build the project dimension: one row per input row, keyed by project id, with no history."""
    return projects.select(F.col("project_id").alias("project_key"), "*")


def dim_employee(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 employee dimension: one row per source version, keyed by version id."""
    return versions.withColumnRenamed("employee_version_id", "employee_key")


def dim_client(projects: DataFrame) -> DataFrame:
    """Build a stub dimension of the clients referenced by projects, with null names."""
    return build_stub_dimension(projects, "client")


def dim_office(projects: DataFrame) -> DataFrame:
    """Build a stub dimension of the offices referenced by projects, with null names."""
    return build_stub_dimension(projects, "office")


def build_stub_dimension(projects: DataFrame, entity: str) -> DataFrame:
    """Return a key, id and null name for each distinct non-null `<entity>_id` in `projects`."""
    ids = filter_not_null(projects, f"{entity}_id").select(f"{entity}_id").distinct()
    return ids.selectExpr(
        f"{entity}_id AS {entity}_key", "*", f"string(NULL) AS {entity}_name"
    )


def build_enriched_dimension(
    projects: DataFrame, master_data: DataFrame, entity: str
) -> DataFrame:
    """Enrich a stub dimension with master data, keeping members from both sides.

    The result has the stub columns, the remaining master data columns, an `in_master` flag, and
    the number of `projects` that reference each member.
    """
    id_col = f"{entity}_id"
    project_counts = (
        filter_not_null(projects, id_col)
        .groupBy(id_col)
        .agg(F.count_distinct("project_id").alias("projects"))
    )
    return (
        master_data.withColumn("in_master", F.lit(True))
        .join(project_counts, id_col, "full")
        .fillna({"in_master": False, "projects": 0})
        .select(F.col(id_col).alias(f"{entity}_key"), "*")
    )


def month_spine(
    spark: SparkSession,
    start: date = dates.CALENDAR_START,
    end: date = dates.CALENDAR_END,
) -> DataFrame:
    """Generate one `report_month` row per month from `start` to `end`, inclusive."""
    months = dates.months_spanned(F.lit(start), F.lit(end))
    return spark.range(1, numPartitions=1).select(
        F.explode(months).alias("report_month")
    )


def dim_date(
    spark: SparkSession,
    start: date = dates.CALENDAR_START,
    end: date = dates.CALENDAR_END,
) -> DataFrame:
    """Build the date dimension at monthly grain, keyed by the first day of each month."""
    return describe_months(month_spine(spark, start, end))


def describe_months(months: DataFrame) -> DataFrame:
    """Return the date key and calendar attributes for each `report_month`."""
    with_date_key = months.selectExpr("report_month AS date_key", "report_month")
    return with_date_key.withColumns(dates.calendar_attributes("report_month"))

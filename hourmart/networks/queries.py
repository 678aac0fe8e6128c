"""Entry points that read source tables and run the network analyses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hourmart.defaults import REPORT_DATE
from hourmart.functions.measures import cast_decimals_to_double
from hourmart.networks import ownership, staffing
from hourmart.sources.readers import read_sources
from hourmart.sources.staged import read_approved, read_billed


def client_group_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Roll up revenue through a client ownership hierarchy of any depth."""
    projects, clients = read_sources(spark, source, "src_projects", "src_clients")
    return cast_decimals_to_double(
        ownership.group_revenue(read_approved(spark, source), projects, clients)
    )


def project_staff_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return pairs of projects staffed by the same employees in the same months."""
    return staffing.project_overlap(read_billed(spark, source))


def staffing_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Return each quarter's clusters of employees connected by shared projects."""
    versions, projects = read_sources(spark, source, "src_employees", "src_projects")
    return staffing.staffing_clusters(read_billed(spark, source), versions, projects)


def key_people_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score employees and projects by their centrality in the graph of billable work."""
    versions, projects = read_sources(spark, source, "src_employees", "src_projects")
    return staffing.centrality(read_billed(spark, source), versions, projects)


def delay_exposure(
    spark: SparkSession, source: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each project's hop count to the nearest overdue project through shared staff."""
    versions, projects = read_sources(spark, source, "src_employees", "src_projects")
    return staffing.delay_exposure(
        read_billed(spark, source), versions, projects, report_date
    )

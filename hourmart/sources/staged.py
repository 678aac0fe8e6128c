"""Readers that apply the staging transformations to source tables."""

from pyspark.sql import DataFrame, SparkSession

from hourmart.operators.staging import STAGES
from hourmart.sources.readers import read_source


def read_staged(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one of the build's six source tables and apply its staging transformation."""
    return STAGES[table](read_source(spark, source, table))


def read_approved(spark: SparkSession, source: str) -> DataFrame:
    """Read approved entries from the landing table, including redelivered duplicates."""
    return read_staged(spark, source, "src_timesheet_entries")


def read_billed(spark: SparkSession, source: str) -> DataFrame:
    """Read approved, billable entries."""
    return read_approved(spark, source).filter("is_billable")

"""Jobs that load the snapshot history table, which accumulates one partition per month."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hourmart.defaults import REPORT_MONTHS
from hourmart.functions.measures import cast_decimals_to_double
from hourmart.operators import snapshot
from hourmart.plans.marts import staged_snapshot_sources
from hourmart.storage.tables import Warehouse

HISTORY_TABLE = "fct_project_monthly_history"


def load_month(
    warehouse: Warehouse,
    projects: DataFrame,
    entries: DataFrame,
    employees: DataFrame,
    snapshot_month: int,
    as_of: datetime | None = None,
) -> None:
    """Overwrite one month from staged tables, with a lookback relative to `as_of` (default: now).

    An empty result clears the partition, and a failed load leaves it unchanged.
    """
    df = snapshot.fct_project_monthly_as_of(
        projects, entries, employees, snapshot_month, as_of
    )
    warehouse.table(HISTORY_TABLE).replace_partitions(
        df, "snapshot_month", [snapshot_month]
    )


def load_project_month(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    snapshot_month: int = snapshot.DEFAULT_SNAPSHOT_MONTH,
    as_of: datetime | None = None,
) -> DataFrame:
    """Reload one month of the snapshot history from the sources, and return all months."""
    warehouse = Warehouse(spark, target)
    load_month(
        warehouse, *staged_snapshot_sources(spark, source), snapshot_month, as_of
    )
    return cast_decimals_to_double(warehouse.read(HISTORY_TABLE))


def backfill_project_months(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    months: Sequence[int] = REPORT_MONTHS,
) -> DataFrame:
    """Overwrite multiple months of the snapshot history, each with its own lookback window.

    The partitions are published atomically, so an interrupted backfill is safe to rerun.
    """
    df = snapshot.fct_project_months(*staged_snapshot_sources(spark, source), months)
    table = Warehouse(spark, target).table(HISTORY_TABLE)
    table.replace_partitions(df, "snapshot_month", months)
    return cast_decimals_to_double(table.read())

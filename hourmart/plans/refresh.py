"""Jobs that incrementally refresh a published star schema.

They can run in any order and any number of times on one target. Each builds the star schema first
if it doesn't exist.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hourmart.functions.measures import cast_decimals_to_double
from hourmart.operators.id_ranges import split_by_bloom_filter
from hourmart.plans.build import FACT_TABLE, build, read_build_sources
from hourmart.plans.star_updates import StoredStar
from hourmart.sources.readers import read_source, read_sources
from hourmart.storage.scratch import materialize
from hourmart.storage.tables import Warehouse


def get_or_build_star(
    sources: Mapping[str, DataFrame], warehouse: Warehouse
) -> StoredStar:
    """Return the warehouse's star schema, building it from `sources` if it doesn't exist."""
    if not warehouse.table(FACT_TABLE).exists():
        # Skip session views, which would return stale data after the update.
        build(sources, warehouse, session_views=False)
    return StoredStar(warehouse, sources["src_timesheet_entries"])


def distinct_star_sources(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read the star schema's sources and remove exact duplicate rows."""
    sources = read_build_sources(spark, source, star_only=True)
    return {
        name: (
            _deduplicate_entries(df)
            if name == "src_timesheet_entries"
            else df.distinct()
        )
        for name, df in sources.items()
    }


def refresh_changed_months(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the entry change log to the published fact table, rewriting only affected months."""
    warehouse = Warehouse(spark, target)
    change_log = read_source(spark, source, "entry_changes")
    sources = read_build_sources(spark, source, star_only=True)
    get_or_build_star(sources, warehouse).update(entry_changes=change_log)
    return cast_decimals_to_double(warehouse.read(FACT_TABLE))


def rekey_fact_projects(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the project change feed to the star schema, adding facts for late-arriving projects."""
    warehouse = Warehouse(spark, target)
    change_feed = read_source(spark, source, "project_changes")
    sources = read_build_sources(spark, source, star_only=True)
    get_or_build_star(sources, warehouse).update(project_changes=change_feed)
    return cast_decimals_to_double(warehouse.read(FACT_TABLE))


def nightly_star_update(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply new entry, project and employee changes to the star, using deduplicated sources."""
    feeds = read_sources(spark, source, "entry_changes", "project_changes")
    warehouse = Warehouse(spark, target)
    sources = distinct_star_sources(spark, source)
    get_or_build_star(sources, warehouse).update(*feeds, sources["src_employees"])
    return cast_decimals_to_double(warehouse.read(FACT_TABLE))


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries so that the result can be read repeatedly without a shuffle.

    Entries with a possibly duplicated id are deduplicated and materialized once. The rest are read
    directly from the input.
    """
    duplicate_ids = (
        entries.groupBy("entry_id").count().filter("count > 1").select("entry_id")
    )
    candidates, unique_entries = split_by_bloom_filter(
        entries, materialize(duplicate_ids)
    )
    return unique_entries.union(materialize(candidates.distinct()))

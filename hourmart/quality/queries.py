"""Entry points that run data quality checks, audits and reconciliations against a source."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from hourmart.defaults import REFERENCE_RUN_TIME, REPORT_MONTHS
from hourmart.functions.dates import in_months, month_start
from hourmart.functions.measures import cast_decimals_to_double
from hourmart.operators import history, snapshot
from hourmart.operators.star import FACT_GRAIN, Star
from hourmart.plans.build import (
    build,
    published_fact,
    published_models,
    read_build_sources,
)
from hourmart.plans.marts import publish_star_fact
from hourmart.quality import checks, entry_audits, reconciliation, source_checks, suite
from hourmart.sources.readers import read_source, read_sources
from hourmart.sources.schemas import SNAPSHOT_SOURCES, STAR_SOURCES
from hourmart.sources.staged import read_approved, read_staged
from hourmart.storage.tables import Warehouse


def quality_report(
    spark: SparkSession, source: str, target: str | None = None, star_only: bool = False
) -> DataFrame:
    """Run the check suite on the models published in `target`, or on a dry-run build."""
    sources = read_build_sources(spark, source, star_only)
    warehouse = Warehouse(spark, target)
    if target:
        models = published_models(sources, warehouse)
    else:
        results = build(sources, warehouse, session_views=False)
        models = {result.model.name: result.rows for result in results}
    return suite.run_checks(models, suite.get_checks_for_models(models))


def check_unique(
    spark: SparkSession,
    source: str,
    table: str = "projects",
    column: str = "projectcode",
) -> DataFrame:
    """Return the duplicate values in a source column."""
    return cast_decimals_to_double(
        checks.check_unique(read_source(spark, source, table), column)
    )


def check_grain(
    spark: SparkSession,
    source: str,
    table: str = "src_budget_allocations",
    by: Sequence[str] = ("project_id", "budget_month"),
) -> DataFrame:
    """Return the duplicate values of the composite key `by` in a source table."""
    return cast_decimals_to_double(
        checks.check_grain(read_source(spark, source, table), by)
    )


def check_not_null(
    spark: SparkSession,
    source: str,
    table: str = "src_timesheet_entries",
    column: str = "hours",
) -> DataFrame:
    """Return the rows of a source table where `column` is null."""
    return cast_decimals_to_double(
        checks.check_not_null(read_source(spark, source, table), column)
    )


def check_relationship(
    spark: SparkSession,
    source: str,
    table: str = "src_budget_allocations",
    column: str = "project_id",
    parent: str = "src_projects",
    key: str = "project_id",
) -> DataFrame:
    """Return the rows of a source table whose foreign key has no match in the parent table."""
    child_df, parent_df = read_sources(spark, source, table, parent)
    return cast_decimals_to_double(
        checks.check_relationship(child_df, column, parent_df, key)
    )


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return duplicate primary key values in the landed source tables."""
    return source_checks.find_duplicate_keys(partial(read_source, spark, source))


def check_required_values(spark: SparkSession, source: str) -> DataFrame:
    """Return source rows with a null in a column that the models require."""
    return cast_decimals_to_double(
        source_checks.find_missing_values(partial(read_source, spark, source))
    )


def check_source_relationships(spark: SparkSession, source: str) -> DataFrame:
    """Return orphaned foreign key values in the source tables."""
    return source_checks.find_orphan_keys(partial(read_source, spark, source))


def check_daily_hours(
    spark: SparkSession, source: str, limit: int = checks.HOURS_PER_DAY
) -> DataFrame:
    """Return employee-days whose approved hours exceed `limit`."""
    return cast_decimals_to_double(
        checks.check_daily_hours(read_approved(spark, source), limit)
    )


def check_fact_grain(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return duplicate grain keys in the star fact, read from `target` or a dry-run build."""
    return checks.check_grain(_published_fact(spark, source, target), FACT_GRAIN)


def check_version_ranges(spark: SparkSession, source: str) -> DataFrame:
    """Return gaps, overlaps and invalid date ranges in employee history."""
    return source_checks.find_invalid_version_ranges(
        read_source(spark, source, "src_employees")
    )


def check_entry_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    """Return approved entries dated outside their project or employment date range."""
    versions, projects = read_sources(spark, source, "src_employees", "src_projects")
    return source_checks.find_entries_outside_lifecycle(
        read_approved(spark, source), versions, projects
    )


def calendar_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return the months spanned by approved entries and whether the date dimension covers each."""
    return reconciliation.calendar_coverage(read_approved(spark, source))


def profile_sources(spark: SparkSession, source: str) -> DataFrame:
    """Return row, null and approximate distinct counts for each column of the build's sources."""
    profiles = (
        source_checks.profile_columns(read_source(spark, source, table), table)
        for table in SNAPSHOT_SOURCES + STAR_SOURCES
    )
    return reduce(DataFrame.union, profiles)


def repair_employee_history(spark: SparkSession, source: str) -> DataFrame:
    """Return employee history as periods without gaps, overlaps or redundant versions."""
    return history.repair_history(read_source(spark, source, "src_employees"))


def double_submitted_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return approved entries that duplicate another entry under a different ID."""
    return cast_decimals_to_double(
        entry_audits.find_duplicate_submissions(read_approved(spark, source))
    )


def rate_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return billed rates that are outliers for the same employee and year."""
    return cast_decimals_to_double(
        entry_audits.rate_outliers(read_approved(spark, source))
    )


def unpriced_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Estimate revenue for billable work with no rate, using the last rate charged."""
    return cast_decimals_to_double(
        entry_audits.unpriced_revenue(read_approved(spark, source))
    )


def audit_sample(
    spark: SparkSession, source: str, size: int = 25, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of billed entries, stratified by office and month."""
    projects = read_source(spark, source, "src_projects")
    return entry_audits.stratified_sample(
        read_approved(spark, source), projects, size, seed
    )


def miscounted_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return approved entries that the star fact drops or counts more than once."""
    versions, projects = read_sources(spark, source, "src_employees", "src_projects")
    entries = read_approved(spark, source)
    return cast_decimals_to_double(
        reconciliation.miscounted_entries(entries, versions, projects)
    )


def reconcile_fact_hours(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Reconcile source hours with the star fact, read from `target` or a dry-run build."""
    fact = _published_fact(spark, source, target)
    sources = read_sources(spark, source, *STAR_SOURCES)
    return cast_decimals_to_double(reconciliation.reconcile_hours(*sources, fact))


def compare_snapshot_to_star(
    spark: SparkSession,
    source: str,
    snapshot_month: int = snapshot.DEFAULT_SNAPSHOT_MONTH,
) -> DataFrame:
    """Compare one month's billable hours and revenue between the snapshot and the star fact."""
    staged_dfs = (read_staged(spark, source, table) for table in SNAPSHOT_SOURCES)
    snapshot_df = snapshot.fct_project_monthly(*staged_dfs, snapshot_month)
    entries, versions, projects = read_sources(spark, source, *STAR_SOURCES)
    month_entries = entries.filter(in_months([month_start(snapshot_month)]))
    star = Star.derive(month_entries, versions, projects)
    return cast_decimals_to_double(
        reconciliation.compare_snapshot_to_star(snapshot_df, star)
    )


def diff_entry_sources(spark: SparkSession, source: str) -> DataFrame:
    """Return line items that differ between the operational timesheets and their landed copy."""
    operational_entries = read_staged(spark, source, "timesheet_entries")
    landed_entries = read_source(spark, source, "src_timesheet_entries")
    return cast_decimals_to_double(
        reconciliation.diff_entry_sources(operational_entries, landed_entries)
    )


def lookback_drift(
    spark: SparkSession,
    source: str,
    months: Sequence[int] = REPORT_MONTHS,
    as_of: datetime = REFERENCE_RUN_TIME,
) -> DataFrame:
    """Return rows a backfill adds or drops if its lookback uses run time, not snapshot month."""
    projects = read_staged(spark, source, "projects")
    entries = read_staged(spark, source, "timesheet_entries")
    return cast_decimals_to_double(
        reconciliation.lookback_drift(projects, entries, months, as_of)
    )


def change_feed_adjustments(spark: SparkSession, source: str) -> DataFrame:
    """Return the restatements of hours and revenue caused by the entry change log."""
    change_log = read_source(spark, source, "entry_changes")
    return cast_decimals_to_double(
        reconciliation.change_adjustments(read_approved(spark, source), change_log)
    )


def _published_fact(spark: SparkSession, source: str, target: str | None) -> DataFrame:
    if target:
        return published_fact(Warehouse(spark, target))
    return publish_star_fact(spark, source)

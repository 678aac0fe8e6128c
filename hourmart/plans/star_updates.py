"""Incremental updates to a published star schema from entry, project and employee changes.

The fact partitions that a feed invalidates are marked stale before its rows are written. All feeds
share one scan of the source entries to find them. The stale partitions are overwritten last, in a
single commit. An update interrupted at any point is therefore completed by the next run, and
replaying already applied rows invalidates nothing.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmart.functions.dates import in_months, report_month
from hourmart.operators import changes, dimensions, staging, star
from hourmart.operators.id_ranges import (
    KeyLookup,
    near_ids,
    split_by_bloom_filter,
    prefilter_for_lookups,
)
from hourmart.operators.joins import anti_join, filter_not_null, semi_join, salted_join
from hourmart.plans.build import FACT_TABLE
from hourmart.quality.checks import check_grain
from hourmart.session import run_concurrently
from hourmart.storage.scratch import materialize
from hourmart.storage.tables import Warehouse, partition_values

APPLIED_TABLE = "applied_entry_changes"
STALE_TABLE = "stale_fact_months"

# Run id for incremental writes. Any other id means the fact was built without the entry changes.
UPDATED = "updated"

VALIDITY_COLUMNS = ("employee_key", "employee_id", "valid_from", "valid_to")

# The columns that map an entry to a fact row, and the full set needed to aggregate it.
ATTRIBUTION_COLUMNS = (
    "entry_id",
    "project_id",
    "employee_id",
    "entry_date",
    "is_approved",
)
AGGREGATION_COLUMNS = (*ATTRIBUTION_COLUMNS, "hours", "is_billable", "hourly_rate_usd")


@dataclass(frozen=True)
class _PendingUpdate:
    """Changes computed from a feed but not yet written.

    The affected entries are those in `work` plus those matched by the `search` lookup.
    """

    store: Callable[[], None]
    search: KeyLookup | None = None
    work: Sequence[DataFrame] = ()


class StoredStar:
    """The star schema published in `warehouse`, with the `src_entries` it was built from."""

    def __init__(self, warehouse: Warehouse, src_entries: DataFrame):
        self._warehouse = warehouse
        self._src_entries = src_entries
        self._fact, self._applied, self._stale = map(
            warehouse.table, (FACT_TABLE, APPLIED_TABLE, STALE_TABLE)
        )

    def update(
        self,
        entry_changes: DataFrame | None = None,
        project_changes: DataFrame | None = None,
        employee_versions: DataFrame | None = None,
    ) -> list[str]:
        """Apply any subset of the feeds, in any order, and return the overwritten fact months."""
        if self._applied.exists() and self._fact.last_run_id() != UPDATED:
            applied = self._applied.read()
            self._note_stale(applied, *self._find_work(KeyLookup("entry_id", applied)))
        feeds = {
            self._take_entry_changes: entry_changes,
            self._take_projects: project_changes,
            self._take_versions: employee_versions,
        }
        handlers = [handler for handler, df in feeds.items() if df is not None]
        updates = run_concurrently(
            self._warehouse.spark, lambda fn: fn(feeds[fn]), handlers
        )
        # Each feed sees the others' pre-update state and marks the months it affects as stale.
        if lookups := [pending.search for pending in updates if pending.search]:
            changed_entries = [
                entries for pending in updates for entries in pending.work
            ]
            self._note_stale(*changed_entries, *self._find_work(*lookups))
        run_concurrently(
            self._warehouse.spark, lambda pending: pending.store(), updates
        )
        rekey_months = (
            set() if project_changes is None else self._months_with_outdated_keys()
        )
        return self._replace_months(rekey_months)

    def _take_entry_changes(self, change_log: DataFrame) -> _PendingUpdate:
        applied = self._applied.read_or_empty(changes.latest_entry_changes(change_log))
        current_states = changes.latest_states(
            semi_join(applied, change_log, "entry_id")
        )
        new_changes = materialize(changes.newer_changes(change_log, current_states))
        if new_changes.isEmpty():
            return _PendingUpdate(store=lambda: None)

        def write_changes() -> None:
            self._applied.append(new_changes.drop("previous"))
            self._applied.merge_loads(changes.latest_states)

        # Only an entry's first change supersedes its row in the source.
        lookup = KeyLookup("entry_id", new_changes.filter("previous.entry_id IS NULL"))
        return _PendingUpdate(
            write_changes, lookup, work=(new_changes, new_changes.select("previous.*"))
        )

    def _take_versions(self, versions: DataFrame) -> _PendingUpdate:
        existing = self._warehouse.read("dim_employee")
        merged = materialize(changes.merge_versions(existing, versions))
        changed_versions = materialize(
            changes.diff_rows(existing, merged, VALIDITY_COLUMNS)
        )
        lookup = None
        if min_date := changed_versions.agg(
            F.expr("string(date(min(valid_from)))")
        ).first()[0]:
            lookup = KeyLookup(
                "employee_id", changed_versions, f"entry_date >= DATE '{min_date}'"
            )
        return _PendingUpdate(
            lambda: self._replace_if_changed("dim_employee", merged), lookup
        )

    def _take_projects(self, feed: DataFrame) -> _PendingUpdate:
        projects = materialize(
            changes.upsert_projects(self._warehouse.read("dim_project"), feed)
        )
        fact_projects = self._fact.read().selectExpr("project_key AS project_id")
        late_projects = materialize(
            anti_join(feed.select("project_id"), fact_projects, "project_id")
        )
        lookup = (
            None if late_projects.isEmpty() else KeyLookup("project_id", late_projects)
        )
        return _PendingUpdate(lambda: self._store_projects(projects), lookup)

    def _find_work(self, *lookups: KeyLookup) -> Iterator[DataFrame]:
        """Yield changed entries' source rows, and entries of changed versions and late projects."""
        lookup_rows = {lookup.key: lookup.wanted for lookup in lookups}
        # A salted join scans its input twice, so materialize the small candidate set first.
        candidates = materialize(
            prefilter_for_lookups(
                self._src_entries.select(*ATTRIBUTION_COLUMNS), lookups
            )
        )
        if "entry_id" in lookup_rows:
            originals = semi_join(
                candidates, lookup_rows["entry_id"], "entry_id", salted_join
            )
            yield changes.tracked_entries(materialize(originals), ATTRIBUTION_COLUMNS)
        if lookup_rows.keys() == {"entry_id"}:
            return
        entries = self._with_changes(
            staging.stage_approved_entries(candidates), F.lit(True)
        )
        if "employee_id" in lookup_rows:
            yield star.attach_employee_version(entries, lookup_rows["employee_id"])
        if "project_id" in lookup_rows:
            matched = semi_join(
                entries, lookup_rows["project_id"], "project_id", salted_join
            )
            employee_days = materialize(
                matched.select("employee_id", "entry_date", "is_approved").distinct()
            )
            yield star.attach_employee_version(
                employee_days, self._warehouse.read("dim_employee")
            )

    def _store_projects(self, projects: DataFrame) -> None:
        # Dimension members are never deleted, so both old and new fact keys always resolve.
        def insert_new_members(dimension: str) -> None:
            existing = self._warehouse.read(f"dim_{dimension}")
            new_members = dimensions.build_stub_dimension(projects, dimension).join(
                existing, f"{dimension}_key", "anti"
            )
            if not new_members.isEmpty():
                combined = existing.unionByName(new_members, allowMissingColumns=True)
                self._warehouse.table(f"dim_{dimension}").replace(combined)

        run_concurrently(
            self._warehouse.spark, insert_new_members, ("client", "office")
        )
        self._replace_if_changed("dim_project", projects)

    def _months_with_outdated_keys(self) -> set[str]:
        """Return months with outdated client or office keys, or fan-out from duplicate projects."""
        fact = self._fact.read()
        projects = self._warehouse.read("dim_project")
        fact_keys = fact.select(
            "project_key", "client_key", "office_key", "report_month"
        ).distinct()
        outdated = fact_keys.join(projects, "project_key").filter(
            "NOT (client_key <=> client_id AND office_key <=> office_id)"
        )
        candidates = semi_join(fact, projects.filter("was_repeated"), "project_key")
        duplicates = check_grain(candidates, star.FACT_GRAIN)
        months = outdated.select("report_month").union(
            duplicates.select("report_month")
        )
        return set(partition_values(months, "report_month"))

    def _replace_months(self, rekey_months: set[str]) -> list[str]:
        """Recompute stale months from entries and rekey other `rekey_months`, keeping totals."""
        stale_months = self._stale_months()
        if months := sorted(stale_months | rekey_months):
            employees, projects = map(
                self._warehouse.read, ("dim_employee", "dim_project")
            )
            attributed = star.attach_employee_version(
                self._entries(in_months(stale_months)), employees
            )
            existing_totals = star.detach_project_keys(
                self._fact.read_partitions(rekey_months - stale_months)
            )
            monthly_totals = star.monthly_version_hours(attributed).unionByName(
                existing_totals
            )
            fact = star.attach_project_keys(monthly_totals, projects)
            self._fact.replace_partitions(fact, "report_month", months, UPDATED)
        if stale_months:
            self._stale.replace(self._stale.read().limit(0))
        return months

    def _entries(self, predicate: Column) -> DataFrame:
        """Return approved entries with all changes applied, pushing `predicate` down to the scan."""
        entries = staging.stage_approved_entries(self._src_entries.filter(predicate))
        if not self._applied.exists():
            return entries
        candidates, unchanged = split_by_bloom_filter(
            entries.select(*AGGREGATION_COLUMNS), self._applied.read()
        )
        return unchanged.unionByName(
            self._with_changes(materialize(candidates), predicate)
        )

    def _with_changes(self, entries: DataFrame, predicate: Column) -> DataFrame:
        """Union unchanged `entries` with changed entries that are approved and match `predicate`."""
        if not self._applied.exists():
            return entries
        applied = self._applied.read()
        latest = changes.latest_states(applied).filter("NOT is_deleted")
        changed = staging.stage_approved_entries(latest.filter(predicate)).select(
            *entries.columns
        )
        return materialize(
            anti_join(entries, applied, "entry_id", salted_join).union(changed)
        )

    def _stale_months(self) -> set[str]:
        if not self._stale.exists():
            return set()
        return set(partition_values(self._stale.read(), "report_month"))

    def _note_stale(self, *affected_entries: DataFrame) -> None:
        dates = (
            entries.filter("is_approved").select("entry_date")
            for entries in affected_entries
        )
        non_null_dates = filter_not_null(reduce(DataFrame.union, dates), "entry_date")
        if months := partition_values(non_null_dates, report_month()):
            one_row = self._warehouse.spark.range(1, numPartitions=1)
            self._stale.append(
                one_row.select(F.explode(F.lit(months)).alias("report_month"))
            )

    def _replace_if_changed(self, table_name: str, df: DataFrame) -> None:
        table = self._warehouse.table(table_name)
        existing = table.read()
        columns_match = existing.columns == df.columns
        if (
            not columns_match
            or not changes.diff_rows(existing, df, df.columns).isEmpty()
        ):
            table.replace(df)

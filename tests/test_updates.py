"""Tests for merges, refreshes and file loads with batched, out-of-order or replayed input."""

from datetime import date
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hourmart.functions.measures import cast_decimals_to_double
from hourmart.plans import capture, ingest, marts, merges, refresh
from hourmart.plans.build import build_all_models, read_build_sources
from hourmart.quality.queries import quality_report
from hourmart.registry import defining_sql
from hourmart.sources.entry_files import read_entry_files
from hourmart.sources.readers import read_source
from hourmart.storage.tables import Table
from tests import messy_firm, small_firm
from tests.helpers import (
    append_source_file,
    make_approved_entries,
    assert_matches_sql,
    assert_same_rows,
    create_source_df,
    make_records,
)
from tests.small_firm import make_change_record

MESSY_TABLES = messy_firm.tables()


def shuffled_batches(spark, table_name: str) -> list:
    """Split a feed into three randomly ordered batches, followed by a replay of the first."""
    rows = Random(3).sample(MESSY_TABLES[table_name], len(MESSY_TABLES[table_name]))
    return [
        create_source_df(spark, table_name, rows[offset::3]) for offset in (0, 1, 2, 0)
    ]


def test_entry_merge_matches_sql_for_out_of_order_and_replayed_batches(
    spark, messy_source, warehouse
):
    table = warehouse.table("entries")
    merges.store_entries(
        table, read_source(spark, messy_source, "src_timesheet_entries")
    )
    for batch_df in shuffled_batches(spark, "entry_changes"):
        merges.merge_into_entries(table, batch_df)
    merged_df = cast_decimals_to_double(merges.current_entries(table))
    assert_matches_sql(
        merged_df, defining_sql(merges.merge_entry_changes), messy_source
    )


def test_stale_changes_do_not_overwrite_updates_or_undo_deletes(spark, warehouse):
    table = warehouse.table("entries")
    merges.store_entries(
        table, create_source_df(spark, "src_timesheet_entries", small_firm.ENTRIES[:2])
    )
    newer_changes = [
        make_change_record(8, "delete", 1),
        make_change_record(9, "update", 2, hours=1),
    ]
    merges.merge_into_entries(
        table, create_source_df(spark, "entry_changes", newer_changes)
    )
    folders_before = table.folders()

    older_changes = [
        make_change_record(3, "update", 1),
        make_change_record(4, "update", 2, hours=5),
    ]
    merges.merge_into_entries(
        table, create_source_df(spark, "entry_changes", older_changes + newer_changes)
    )
    assert table.folders() == folders_before
    current_df = merges.current_entries(table).select(
        "entry_id", "hours", "last_change_id"
    )
    assert_same_rows(current_df, [(2, 1, 9)])


def test_failed_merge_leaves_entries_unchanged(spark, warehouse):
    table = warehouse.table("entries")
    merges.store_entries(
        table, create_source_df(spark, "src_timesheet_entries", small_firm.ENTRIES)
    )
    rows_before = table.read().collect()
    changes_df = create_source_df(
        spark,
        "entry_changes",
        [make_change_record(1, "update", 1), make_change_record(2, "delete", 2)],
    )
    with pytest.raises(PySparkException):
        merges.merge_into_entries(
            table, changes_df.filter(F.assert_true(F.col("change_id") < 2).isNull())
        )
    assert_same_rows(table.read(), rows_before)


def test_project_upsert_matches_sql_for_out_of_order_and_replayed_batches(
    spark, messy_source, warehouse
):
    marts.dim_project(spark, messy_source, warehouse.root)
    table = warehouse.table("dim_project")
    for batch_df in shuffled_batches(spark, "project_changes"):
        merges.upsert_into_projects(table, batch_df)
    upserted_df = cast_decimals_to_double(
        table.read().drop("last_change_id", "was_repeated")
    )
    assert_matches_sql(
        upserted_df, defining_sql(merges.upsert_dim_project), messy_source
    )


def test_employee_merge_closes_inserts_and_corrects_versions(
    spark, small_source, warehouse
):
    analyst, senior, lead = small_firm.VERSIONS
    departed = {**lead, "employee_version_id": 31, "employee_id": 3}
    unchanged = {**lead, "employee_version_id": 41, "employee_id": 4}
    initial_versions = [
        {**analyst, "valid_to": None, "is_current": True},
        {**lead, "role": None},
    ]
    marts.dim_employee(
        spark,
        small_source(versions=[*initial_versions, departed, unchanged, unchanged]),
        warehouse.root,
    )

    source = small_source(versions=[analyst, senior, senior, lead, unchanged])
    for _ in range(2):
        merged_df = merges.merge_employee_versions(spark, source, warehouse.root)
        assert_same_rows(
            merged_df.select(
                "employee_key", "role", "valid_to", "is_current", "action"
            ),
            [
                (11, "Analyst", "2024-10-15 14:00:00", False, "closed"),
                (12, "Senior", "9999-12-31 00:00:00", True, "inserted"),
                (21, "Lead", "9999-12-31 00:00:00", True, "corrected"),
                (31, "Lead", "9999-12-31 00:00:00", True, "unchanged"),
                (41, "Lead", "9999-12-31 00:00:00", True, "unchanged"),
            ],
        )


def test_initial_employee_merge_inserts_all_versions(spark, small_source):
    merged_df = merges.merge_employee_versions(spark, small_source())
    assert [row.action for row in merged_df.collect()] == ["inserted"] * 3


def test_refresh_handles_entry_moved_between_month_partitions(
    spark, small_source, warehouse
):
    source = small_source()
    fact_table = warehouse.table("fct_timesheet_monthly")
    refresh.refresh_changed_months(spark, source, warehouse.root)
    october_folder = fact_table.folders()[0]

    for change_id, entry_date in enumerate([date(2024, 12, 1), date(2025, 1, 1)]):
        append_source_file(
            source,
            "entry_changes",
            [make_change_record(change_id, "update", 5, entry_date=entry_date)],
        )
        refreshed_df = refresh.refresh_changed_months(spark, source, warehouse.root)
        monthly_hours_df = refreshed_df.groupBy("report_month").sum("total_hours")
        assert_same_rows(
            monthly_hours_df, [(date(2024, 10, 1), 43.25), (entry_date, 24)]
        )
    assert october_folder in fact_table.folders()


def test_rekey_adds_late_arriving_projects_and_preserves_referential_integrity(
    spark, small_source, warehouse
):
    project_changes = make_records(
        "change_id project_id client_id office_id", (1, 3, 40, None), (2, 99, 50, 300)
    )
    source = small_source(
        project_changes=project_changes,
        projects=[*small_firm.PROJECTS, small_firm.PROJECTS[2]],
    )
    for _ in range(2):
        fact_df = refresh.rekey_fact_projects(spark, source, warehouse.root)
        assert_same_rows(
            fact_df.filter("project_key IN (3, 99)").select(
                "project_key", "client_key", "office_key", "total_hours"
            ),
            [(3, 40, None, 4.25), (99, 50, 300, 1)],
        )
    report_df = quality_report(spark, source, warehouse.root, star_only=True)
    assert [
        row.passed for row in report_df.filter("check_name = 'relationships'").collect()
    ] == [True] * 4


def test_extract_files_are_loaded_once_and_malformed_lines_quarantined(
    spark, tmp_path, warehouse
):
    # All lines, including the malformed ones, are synthetic test data.
    lines = [
        "entry_id,project_id,employee_id",
        ' 1 ,"7",8,2024-02-29,7.5,T,,0,,2024-03-10 02:30:00',
        "",
        "2,7,8,2023-02-29,7.5,t,,0,,",
        "3,7,8,2024-02-29,7,5,t,,0,,",
        '4,"",8,2024-02-29,7.5,t,,0,,',
    ]
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    (landing_dir / "monday.csv").write_text("\r\n".join(lines))
    ingest.load_lines(warehouse, read_entry_files(spark, str(landing_dir)))
    (landing_dir / "tuesday.csv").write_text(lines[1])
    ingest.load_lines(warehouse, read_entry_files(spark, str(landing_dir)))

    assert_same_rows(
        warehouse.read(ingest.ENTRY_TABLE).select(
            "file_name", "entry_id", "hours", "is_billable"
        ),
        [
            (f"file:{landing_dir}/{day}.csv", 1, 7.5, True)
            for day in ("monday", "tuesday")
        ],
    )
    assert_same_rows(
        warehouse.read(ingest.QUARANTINE_TABLE).select("line_text", "verdict"),
        zip(lines[3:], ["bad_value", "field_count", "missing_value"]),
    )


def test_ingest_loads_same_named_files_and_rejects_modified_file(
    spark, tmp_path, warehouse
):
    def write_and_ingest(folder: str, **entry_ids: int) -> None:
        (tmp_path / folder).mkdir(exist_ok=True)
        for file_stem, entry_id in entry_ids.items():
            (tmp_path / folder / f"{file_stem}.csv").write_text(
                f"{entry_id},7,8,2024-02-29,7.5,t,,0,,"
            )
        ingest.load_lines(warehouse, read_entry_files(spark, str(tmp_path / folder)))

    write_and_ingest("first", entries=1)
    write_and_ingest("second", entries=2)
    with pytest.raises(ingest.ChangedFileError, match="first/entries.csv"):
        write_and_ingest("first", entries=9, other=3)
    loaded_rows = ingest.loaded_lines(warehouse).collect()
    assert sorted(row.entry_id for row in loaded_rows) == [1, 2, 3]
    assert len({row.line_id for row in loaded_rows}) == 3


@pytest.fixture
def late_project_source(small_source) -> str:
    """Create a source where late-arriving project 99 has its only entry deleted and gains another."""
    return small_source(
        project_changes=make_records(
            "change_id project_id client_id office_id", (1, 99, 50, 300)
        ),
        entry_changes=[
            make_change_record(1, "delete", 11),
            make_change_record(2, "update", 9, project_id=99),
        ],
    )


LATE_ARRIVING_ROWS = [(99, 21, date(2024, 10, 1), 50, 300, 6, 0, 6, 480)]


@pytest.mark.parametrize("order", [1, -1], ids=["refresh first", "rekey first"])
def test_refresh_and_rekey_are_order_independent_and_rewrite_only_changed_partitions(
    spark, late_project_source, warehouse, order
):
    build_all_models(spark, late_project_source, warehouse.root, star_only=True)
    fact_table = warehouse.table("fct_timesheet_monthly")
    project_table = warehouse.table("dim_project")
    november_folder = fact_table.folders()[1]
    folders_by_run = []
    for _ in range(2):
        for job in [refresh.refresh_changed_months, refresh.rekey_fact_projects][
            ::order
        ]:
            fact_df = job(spark, late_project_source, warehouse.root)
        assert_same_rows(fact_df.filter("project_key IN (4, 99)"), LATE_ARRIVING_ROWS)
        folders_by_run.append(fact_table.folders() + project_table.folders())
    assert (
        folders_by_run[0] == folders_by_run[1] and november_folder in folders_by_run[0]
    )


def test_changes_are_reapplied_after_failed_update_and_after_rebuild(
    spark, late_project_source, warehouse
):
    def fail_write(*args):
        raise OSError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "replace_partitions", fail_write)
        refresh.nightly_star_update(spark, late_project_source, warehouse.root)
    recovered_df = refresh.nightly_star_update(
        spark, late_project_source, warehouse.root
    )
    assert_same_rows(recovered_df.filter("project_key IN (4, 99)"), LATE_ARRIVING_ROWS)

    build_all_models(spark, late_project_source, warehouse.root, star_only=True)
    refreshed_df = refresh.refresh_changed_months(
        spark, late_project_source, warehouse.root
    )
    assert refreshed_df.filter("project_key IN (4, 99)").isEmpty()


def create_feed_dfs(
    spark, entry_changes=(), project_changes=(), employee_versions=()
) -> list:
    rows_by_table = {
        "entry_changes": entry_changes,
        "project_changes": project_changes,
        "src_employees": employee_versions,
    }
    return [
        create_source_df(spark, table_name, rows)
        for table_name, rows in rows_by_table.items()
    ]


def test_feeds_share_entry_scan_and_replayed_changes_skip_it(
    spark, small_source, warehouse
):
    scan_count = spark.sparkContext.accumulator(0)

    def record_scan(rows):
        scan_count.add(1)
        return rows

    sources = read_build_sources(spark, small_source(), star_only=True)
    entries_df = sources["src_timesheet_entries"]
    instrumented_df = spark.createDataFrame(
        entries_df.coalesce(1).rdd.mapPartitions(record_scan), entries_df.schema
    )
    star = refresh.get_or_build_star(
        {**sources, "src_timesheet_entries": instrumented_df}, warehouse
    )

    def update_and_count_scans(*feed_dfs) -> int:
        scans_before = scan_count.value
        star.update(*feed_dfs)
        return scan_count.value - scans_before

    feed_dfs = create_feed_dfs(
        spark,
        [make_change_record(1, "update", 5, hours=1)],
        make_records("change_id project_id", (1, 99)),
        make_records(
            "employee_version_id employee_id valid_from", (91, 9, "2024-01-01")
        ),
    )
    # Allow one scan to find the stale month partitions and three to overwrite them.
    assert 0 < update_and_count_scans(*feed_dfs) <= 4
    assert update_and_count_scans(feed_dfs[0]) == 0


def test_update_replaces_only_affected_months_with_null_keys_and_duplicates(
    spark, small_source, warehouse
):
    entries = make_approved_entries(
        "entry_id project_id employee_id entry_date hours",
        *[(1, 1, 1, "2024-01-05", 1)] * 2,  # Updated by the change log
        *[(2, 99, 1, "2024-02-05", 2)] * 2,  # Late-arriving project
        (3, 1, 9, "2024-03-05", 3),  # Late-arriving employee version
        (4, 99, 9, "2024-04-05", 4),  # Both arrive late, but the entry is deleted first
        (5, None, 1, "2024-05-05", 5),
        (6, 99, None, "2024-05-05", 6),
        (7, 99, 9, None, 7),
        (None, 1, 1, "2024-05-05", 8),
        (None, 1, 1, "2024-01-05", 9),
    )
    sources = read_build_sources(
        spark, small_source(src_timesheet_entries=entries), star_only=True
    )
    star = refresh.get_or_build_star(sources, warehouse)
    earlier_changes = [
        make_change_record(1, "update", 1, entry_date="2024-06-05"),
        make_change_record(2, "delete", 4),
    ]
    refreshed_months = star.update(*create_feed_dfs(spark, earlier_changes))
    assert refreshed_months == ["2024-01-01", "2024-04-01", "2024-06-01"]

    later_changes = [
        make_change_record(3, "update", 1, entry_date="2024-07-05", hours=10),
        make_change_record(4, "delete", None),
    ]
    project_changes = make_records("change_id project_id", (1, 99), (2, None))
    employee_versions = make_records(
        "employee_version_id employee_id valid_from",
        (91, 9, "2024-01-01"),
        (92, None, "2024-01-01"),
        (93, 1, None),
    )
    refreshed_months = star.update(
        *create_feed_dfs(
            spark, later_changes * 2, project_changes * 2, employee_versions * 2
        )
    )
    assert refreshed_months == ["2024-02-01", "2024-03-01", "2024-06-01", "2024-07-01"]
    assert star.update(*create_feed_dfs(spark)) == []
    fact_df = warehouse.read("fct_timesheet_monthly")
    assert_same_rows(
        fact_df.selectExpr(
            "month(report_month)", "project_key", "employee_key", "total_hours"
        ),
        [(1, 1, 11, 9), (2, 99, 11, 4), (3, 1, 91, 3), (5, 1, 11, 8), (7, 1, 11, 10)],
    )


def test_daily_snapshots_produce_scd2_versions_with_stable_ids(spark, warehouse):
    roles_by_day = {1: ["a", "a"], 2: ["a", None], 5: ["b", "a"], 6: ["a", "a"]}
    snapshot_rows = [
        dict(
            copy_row_id=10 * day + employee_id,
            copy_date=date(2025, 1, day),
            employeeid=employee_id,
            role=role,
        )
        for day, roles in roles_by_day.items()
        for employee_id, role in enumerate(roles)
        if role
    ]
    snapshot_rows.append(
        {**snapshot_rows[2], "copy_row_id": 19, "role": "read earlier that day"}
    )
    table = warehouse.table("history")
    for days in (1, 2), (2, 5), (6,), (1, 6):
        batch = [row for row in snapshot_rows if row["copy_date"].day in days]
        capture.apply_daily_snapshots(
            table, create_source_df(spark, "employee_copies", batch)
        )
    assert_same_rows(
        table.read().selectExpr(
            "employee_version_id", "role", "day(valid_from)", "day(valid_to)"
        ),
        [
            (10, "a", 1, 5),
            (50, "b", 5, 6),
            (60, "a", 6, None),
            (11, "a", 1, 2),
            (51, "a", 5, None),
        ],
    )

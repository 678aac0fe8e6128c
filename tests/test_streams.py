"""Test that streams match batch results regardless of micro-batch boundaries or interruptions."""

from datetime import datetime
from itertools import count
from random import Random

import pytest

from hourmart.operators.id_ranges import near_ids
from hourmart.plans.build import build_all_models
from hourmart.reports.queries import slice_work
from hourmart.sources.readers import stream_source
from hourmart.storage import tables as storage
from hourmart.storage.files import Folder
from hourmart.streaming import landing, queries, runner
from hourmart.streaming.ledger import Ledger
from hourmart.streaming.runner import Sink, append_by_id
from tests import small_firm
from tests.helpers import append_source_file, assert_same_rows
from tests.small_firm import make_change_record

ENTRIES = "src_timesheet_entries"
LOG = "entry_changes"

STREAMS = {
    queries.stream_land_entries: ENTRIES,
    queries.stream_fct_timesheet_monthly: ENTRIES,
    queries.stream_daily_hours_alerts: ENTRIES,
    queries.stream_budget_alerts: ENTRIES,
    queries.stream_submission_sessions: ENTRIES,
    queries.stream_late_submissions: ENTRIES,
    queries.stream_entry_changes: LOG,
    queries.stream_approval_deadline: LOG,
}


def fail_after_next_publish(monkeypatch) -> None:
    """Make the stream fail right after it publishes a table, before its batch is committed."""
    original_create_text = Folder.create_text
    call_counter = count()

    def publish_and_fail(*args):
        if next(call_counter) == 0:
            original_create_text(*args)
        raise OSError("stopped")

    monkeypatch.setattr(Folder, "create_text", publish_and_fail)


@pytest.fixture
def deliver(spark, small_source, warehouse):
    """Return a function that appends a file to the small firm source and runs a stream on it."""
    sources = {ENTRIES: small_source(entries=[]), LOG: small_source()}

    def append_and_run(stream, *rows):
        table = STREAMS[stream]
        append_source_file(sources[table], table, rows)
        return stream(spark, sources[table], warehouse.root)

    return append_and_run


def entry(entry_id: int, **values) -> dict:
    return {**small_firm.ENTRIES[0], "entry_id": entry_id, **values}


def test_daily_hours_alert_is_raised_and_cleared(deliver):
    stream = queries.stream_daily_hours_alerts
    alerts_df = deliver(
        stream, entry(1, hours=24), entry(1, hours=24), entry(2, hours=0.01)
    )
    assert_same_rows(alerts_df.select("total_daily_hours", "entries"), [(24.01, 2)])
    assert deliver(stream, entry(3, hours=-0.01), entry(2, hours=0.01)).count() == 0


def test_budget_alert_is_raised_updated_and_cleared(deliver):
    def ingest_and_get_alerts(entry_id: int, hours: float) -> list[str]:
        alerts_df = deliver(
            queries.stream_budget_alerts, entry(entry_id, project_id=4, hours=hours)
        )
        return [row.alert for row in alerts_df.collect()]

    assert ingest_and_get_alerts(1, 4.8) == ["near"]
    assert ingest_and_get_alerts(2, 1.21) == ["over"]
    assert ingest_and_get_alerts(3, -1.22) == []


def test_late_entry_merges_sessions_across_month_boundary(deliver):
    stream = queries.stream_submission_sessions
    start = datetime(2024, 10, 31, 23, 40)
    end = datetime(2024, 11, 1, 0, 40)
    assert (
        deliver(stream, entry(1, created_at=start), entry(2, created_at=end)).count()
        == 2
    )
    merged_df = deliver(stream, entry(3, created_at="2024-11-01 00:10"))
    assert_same_rows(
        merged_df.select("session_start", "session_end", "entries"), [(start, end, 3)]
    )


def test_deleting_last_entry_of_month_removes_monthly_total(deliver):
    totals_df = deliver(
        queries.stream_entry_changes, make_change_record(2, "delete", 5)
    )
    assert totals_df.filter("report_month = '2024-11-01'").count() == 0
    assert_same_rows(
        deliver(queries.stream_entry_changes, make_change_record(1, "update", 5)),
        totals_df,
    )


def test_approval_may_arrive_before_its_submission(deliver):
    stream = queries.stream_approval_deadline
    submitted_at = datetime(2025, 7, 6, 23)
    deadline = datetime(2025, 7, 13, 23)
    after_deadline = deadline.replace(microsecond=1)
    deliver(
        stream,
        make_change_record(3, "update", 1, changed_at=deadline),
        make_change_record(4, "update", 2, changed_at=after_deadline),
    )
    inserts = [
        make_change_record(n, "insert", n, changed_at=submitted_at, is_approved=False)
        for n in (1, 2)
    ]
    assert_same_rows(
        deliver(stream, *inserts),
        [(1, 1, submitted_at, deadline, True), (2, 2, submitted_at, None, False)],
    )


def test_running_stream_ingests_new_files_in_separate_batches(
    spark, small_source, warehouse
):
    source = small_source()
    stream_df = stream_source(spark, source, ENTRIES, bytes_per_batch=1)
    query = landing.land_entries(stream_df, Sink(warehouse, "100 milliseconds"))
    try:
        append_source_file(source, ENTRIES, [entry(1), entry(13, project_id=None)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        landing.landed_entries(warehouse).groupBy("destination").count(),
        [("pending", 1), ("quarantine", 1), ("staged", 11)],
    )
    assert warehouse.table("entries_staged").last_run_id() == "land_entries-1"
    assert not query.lastProgress.stateOperators


@pytest.mark.parametrize("copies, passes", [(0, 2), (100, 3)], ids=["even", "hot id"])
def test_scan_count_does_not_increase_for_later_batches(
    spark, small_source, warehouse, copies, passes
):
    source = small_source(entries=[])
    for first_id in 0, 50:
        ids = [*range(first_id, first_id + 100), *[first_id] * copies]
        append_source_file(source, ENTRIES, map(entry, ids))
        query = landing.land_entries(
            stream_source(spark, source, ENTRIES), Sink(warehouse)
        )
        query.awaitTermination()
        assert sum(
            batch.numInputRows for batch in query.recentProgress
        ) == passes * len(ids)
    assert landing.landed_entries(warehouse).count() == 150


def test_output_files_are_sized_without_recounting_per_table(deliver, spark, warehouse):
    rows = [entry(n, is_approved=n < 25) for n in range(40)]
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(runner, "ROWS_PER_FILE", 10)
        df_class, count_calls = type(spark.range(0)), []
        original_count = df_class.count
        monkeypatch.setattr(
            df_class, "count", lambda df: count_calls.append(df) or original_count(df)
        )
        deliver(queries.stream_land_entries, *rows, *rows)
    tables = [*landing.LANDING_TABLES.values(), "land_entries_seen_ids"]
    assert [len(warehouse.read(name).inputFiles()) for name in tables] == [3, 2, 1, 4]
    assert not count_calls


def test_landing_handles_null_keys_duplicates_and_empty_batches(deliver):
    stream = queries.stream_land_entries
    assert deliver(stream).isEmpty()
    rows = [
        entry(1),
        entry(2, is_approved=None),
        entry(3, entry_date=None),
        entry(None),
    ]
    expected = [(1, "staged"), (2, "pending"), (3, "quarantine"), (None, "staged")]
    for batch in rows * 2, rows[:3], []:
        assert_same_rows(
            deliver(stream, *batch).select("entry_id", "destination"), expected
        )


def test_reports_read_latest_published_fact_table(spark, small_source, warehouse):
    def get_reported_hours() -> float:
        return slice_work(spark, source, by=(), star=warehouse.root).first().total_hours

    source = small_source()
    build_all_models(spark, source, warehouse.root, star_only=True)
    append_source_file(source, ENTRIES, [entry(13, hours=10)])
    queries.stream_fct_timesheet_monthly(spark, source, warehouse.root)
    assert get_reported_hours() == 77.25
    append_source_file(source, ENTRIES, [entry(14, hours=1)])
    build_all_models(spark, source, warehouse.root, star_only=True)
    assert get_reported_hours() == 78.25


def test_entry_change_appends_only_delta_rows(deliver, warehouse):
    deliver(queries.stream_entry_changes)
    table = warehouse.table("project_month_totals")
    initial_folders = table.folders()
    initial_count = table.read().count()
    deliver(queries.stream_entry_changes, make_change_record(1, "update", 1, hours=7))
    assert (
        set(initial_folders) < set(table.folders())
        and table.read().count() == initial_count + 1
    )


def test_id_lookup_scan_stays_bounded_as_history_grows(spark, warehouse):
    def count_scanned_rows(history_size: int) -> int:
        table = warehouse.table(f"history_{history_size}")
        append_by_id(table, spark.range(history_size).toDF("entry_id"), "load")
        batch_df = spark.range(200).selectExpr(
            f"if(id < 100, id, {history_size} - id) AS entry_id"
        )
        matched_df = table.read().filter(near_ids(batch_df))
        assert len(matched_df.collect()) == 200
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert (
        count_scanned_rows(4_000_000) < 60_000 and count_scanned_rows(400_000) < 60_000
    )


def test_ledger_compacts_loads_and_ignores_replayed_batch(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "LOADS_PER_MERGE", 2)
    ledger = Ledger(warehouse.table("sums"), ["month"], {"hours": "bigint"}, "month")
    for batch_id in 1, 2, 2, 3, 4:
        batch_df = spark.range(2).selectExpr("int(id) AS month", f"{batch_id} AS hours")
        ledger.add(batch_df, f"run-{batch_id}")
    assert_same_rows(ledger.read(), [(0, 10), (1, 10)])
    assert len(ledger.table.folders()) == ledger.table.read().count() == 2

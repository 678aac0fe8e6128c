"""Scalability tests: memory use and shuffles stay bounded as tables grow."""

import re
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hourmart.operators import history, id_ranges, joins
from hourmart.plans import refresh
from hourmart.registry import QUERIES, defining_sql
from hourmart.sources.readers import read_source
from hourmart.streaming import runner
from tests.helpers import (
    append_source_file,
    make_approved_entries,
    assert_matches_sql,
    assert_same_rows,
    create_source_df,
    write_source,
)
from tests.small_firm import make_change_record
from tests.test_plans import get_physical_plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame written with `parquet` or `save`."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    for method in "parquet", "save":
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


def get_join_strategies(plans: list[str], key_pattern: str) -> set[str]:
    """Return the strategies of the joins whose plan description matches `key_pattern`."""
    return set(re.findall(rf"(\w+Join) \[.*{key_pattern}", "\n".join(plans)))


def get_shuffle_partition_counts(plan: str, key: str) -> list[int]:
    """Return the partition count of each shuffle whose first partitioning column is `key`."""
    return [
        int(count)
        for count in re.findall(rf"hashpartitioning\({key}#[^)]* (\d+)\)", plan)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "classify_billable_flag",
        "fact_with_unknown_members",
        "predict_unapproved_entries",
    ],
)
def test_history_blocks_are_not_broadcast(spark, messy_source, written_plans, name):
    QUERIES[name](spark, messy_source)
    assert get_join_strategies(written_plans, "summary_level") == {"SortMergeJoin"}


def test_complete_fact_broadcasts_neither_periods_nor_projects(
    spark, messy_source, written_plans
):
    QUERIES["fact_with_unknown_members"](spark, messy_source)
    assert get_join_strategies(written_plans, "summary_.*LeftOuter") == {
        "ShuffledHashJoin"
    }
    assert "Broadcast" not in "".join(written_plans)


@pytest.mark.parametrize(
    "name", ["classify_billable_flag", "predict_unapproved_entries"]
)
def test_scorecards_do_not_broadcast_employees_or_projects(
    spark, messy_source, written_plans, name
):
    scoring_plan = get_physical_plan(QUERIES[name](spark, messy_source))
    key_pattern = "summary_(?:employee|manager|project).*LeftOuter"
    assert get_join_strategies([*written_plans, scoring_plan], key_pattern) == {
        "ShuffledHashJoin"
    }


def test_point_in_time_join_selects_latest_overlapping_version(spark):
    rng = Random(5)
    days = [str(date(2024, 1, 1) + timedelta(n)) for n in range(40)]
    intervals = [
        (emp_id, *rng.sample(days, 2)) for emp_id in range(25) for _ in range(emp_id)
    ]
    versions = [
        dict(
            employee_version_id=version_id,
            employee_id=emp_id,
            valid_from=start,
            valid_to=end,
        )
        for version_id, (emp_id, start, end) in enumerate(intervals)
    ]
    entries = [
        dict(employee_id=emp_id, entry_date=day) for emp_id in range(25) for day in days
    ]

    def get_expected_version(employee_id: int, entry_date: str) -> int | None:
        valid_versions = [
            (start, version_id)
            for version_id, (emp_id, start, end) in enumerate(intervals)
            if emp_id == employee_id and start <= entry_date < end
        ]
        return max(valid_versions)[1] if valid_versions else None

    joined_df = history.attach_effective_version(
        create_source_df(spark, "src_timesheet_entries", entries),
        create_source_df(spark, "src_employees", versions),
        "employee_version_id",
    )
    assert_same_rows(
        joined_df.selectExpr(
            "employee_id", "string(entry_date)", "employee_version_id"
        ),
        [(*entry.values(), get_expected_version(**entry)) for entry in entries],
    )


def test_weeks_join_baselines_once_without_broadcast(
    spark, messy_source, written_plans
):
    QUERIES["unusual_timesheet_weeks"](spark, messy_source)
    assert get_join_strategies(written_plans, "summary_employee_id.*summary_team") == {
        "SortMergeJoin"
    }
    assert not get_join_strategies(written_plans, "summary_employee_id.*summary_kind")


def test_project_and_employee_rates_are_not_broadcast(spark, messy_source):
    plan = get_physical_plan(QUERIES["impute_hourly_rates"](spark, messy_source))
    assert get_join_strategies(
        [plan], "summary_(?:project|employee)_id.*LeftOuter"
    ) == {"SortMergeJoin"}


def test_reading_deduplicated_star_entries_avoids_shuffle(spark, messy_source):
    entries = refresh.distinct_star_sources(spark, messy_source)[
        "src_timesheet_entries"
    ]
    assert not re.search(r"hashpartitioning\(.*entry_id", get_physical_plan(entries))
    assert_same_rows(
        entries, read_source(spark, messy_source, "src_timesheet_entries").distinct()
    )


@pytest.mark.parametrize(
    "words, most_caught", [(1000, 1500), (1, 20_000)], ids=["fine", "full"]
)
def test_bloom_filter_has_no_false_negatives_or_lost_rows(
    spark, monkeypatch, words, most_caught
):
    monkeypatch.setattr(id_ranges, "MOST_WORDS", words)
    df = spark.range(-10_000, 10_000).selectExpr("nullif(id, 0) AS entry_id")
    lookup_ids = df.filter("coalesce(entry_id, 0) % 20 = 0")
    candidates, unmatched = (
        part.collect() for part in id_ranges.split_by_bloom_filter(df, lookup_ids)
    )
    assert (
        set(lookup_ids.collect()) <= set(candidates) and len(candidates) <= most_caught
    )
    assert_same_rows(candidates + unmatched, df)


def test_prefilter_uses_single_scan_for_multiple_lookup_keys(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 7) AS entry_id", "id % 1000 AS employee_id"
    )
    lookups = [
        id_ranges.KeyLookup("entry_id", spark.range(100, 200).toDF("entry_id")),
        id_ranges.KeyLookup(
            "employee_id", spark.range(7, 9).toDF("employee_id"), "employee_id < 8"
        ),
    ]
    candidates_df = id_ranges.prefilter_for_lookups(df, lookups)
    assert get_physical_plan(candidates_df).count("Range (0, 20000") == 1
    expected_df = df.filter("entry_id BETWEEN 100 AND 199 OR employee_id = 7")
    assert (
        expected_df.exceptAll(candidates_df).isEmpty() and candidates_df.count() < 200
    )


def test_deduplication_keeps_partition_sizes_bounded(spark):
    entries = spark.range(3_300_000).selectExpr("id % 3000000 AS entry_id")
    partition_sizes = dict(
        joins.deduplicate_entries(entries)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(partition_sizes.values()) == 3_000_000
        and max(partition_sizes.values()) < 260_000
    )


def test_skewed_duplicates_are_preaggregated_before_repartition(spark):
    entries = spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS entry_id")
    deduplicated_df = joins.deduplicate_entries(entries)
    assert (
        "HashAggregate"
        in get_physical_plan(deduplicated_df).partition("REPARTITION_BY_NUM")[2]
    )
    assert deduplicated_df.count() == 60_001


@pytest.mark.parametrize(
    "name",
    [
        "segment_work_patterns",
        "merge_entry_changes",
        "stream_land_entries",
        "rolling_overtime",
    ],
)
def test_partition_count_scales_with_entry_count(run, written_plans, monkeypatch, name):
    monkeypatch.setattr(joins, "ENTRIES_PER_TASK", 10)
    entries = make_approved_entries(
        "employee_id hours", *((n % 7, n % 9) for n in range(700))
    )
    df = run(
        name,
        src_timesheet_entries=entries,
        entry_changes=[make_change_record(1, "delete", 1)],
    )
    num_partitions = max(70, df.sparkSession.sparkContext.defaultParallelism)
    plans = "".join([*written_plans, get_physical_plan(df)])
    assert re.search(rf"hashpartitioning\(entry_id#\d+L, {num_partitions}\)", plans)


def test_change_log_join_reuses_entry_partitioning(run, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.shuffle.partitions", 997)
    entries = make_approved_entries("hours", (1,), (2,))
    changes = [make_change_record(1, "delete", 1)]
    plan = get_physical_plan(
        run(
            "change_feed_adjustments",
            src_timesheet_entries=entries,
            entry_changes=changes,
        )
    )
    join_subplan = plan.partition("SortMergeJoin")[2]
    assert "REPARTITION_BY_NUM" in re.search("Exchange .*", join_subplan)[0]


def test_large_merge_sizes_partitions_by_row_count(
    spark, tmp_path, written_plans, monkeypatch
):
    monkeypatch.setattr(joins, "ENTRIES_PER_TASK", 10)
    monkeypatch.setattr(joins, "MOST_BROADCAST_KEYS", 10)
    entries = make_approved_entries("hours", *((n % 9,) for n in range(700)))
    changes = [
        make_change_record(n, "update" if n % 4 else "delete", n * 7 % 900, hours=n)
        for n in range(200)
    ]
    hot_key_changes = [
        make_change_record(1000 + n % 300, "update", 7, hours=n % 300)
        for n in range(600)
    ]
    source = write_source(
        tmp_path, src_timesheet_entries=entries, entry_changes=changes + hot_key_changes
    )
    query = QUERIES["merge_entry_changes"]
    assert_matches_sql(query(spark, source), defining_sql(query), source)
    assert get_join_strategies(written_plans, "entry_id") == {"ShuffledHashJoin"}
    num_partitions = max(20, spark.sparkContext.defaultParallelism)
    assert get_shuffle_partition_counts(written_plans[-1], "entry_id") == [
        num_partitions,
        num_partitions,
    ]


def test_batch_is_range_partitioned_into_files_of_bounded_size(spark, warehouse):
    table = warehouse.table("landed")
    runner.append_by_id(
        table, spark.range(6_000_000).selectExpr("-id AS entry_id"), "load"
    )
    aggregates = F.min("entry_id"), F.max("entry_id"), F.count("*")
    file_stats = table.read().groupBy(F.input_file_name()).agg(*aggregates).collect()
    min_ids, max_ids, row_counts = zip(*sorted(stats[1:] for stats in file_stats))
    assert sum(row_counts) == 6_000_000 and max(row_counts) < 700_000
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )


def test_batch_partition_count_accounts_for_existing_ids(
    spark, tmp_path, warehouse, written_plans, monkeypatch
):
    monkeypatch.setattr(joins, "ENTRIES_PER_TASK", 10)
    monkeypatch.setattr(runner, "near_ids", lambda batch: F.lit(True))
    entries = make_approved_entries("hours", *((n % 9,) for n in range(395)))
    source = write_source(tmp_path / "source", src_timesheet_entries=entries[:390])
    QUERIES["stream_land_entries"](spark, source, warehouse.root)
    written_plans.clear()
    append_source_file(source, "src_timesheet_entries", entries[385:])
    ingested_df = QUERIES["stream_land_entries"](spark, source, warehouse.root)
    assert_same_rows(ingested_df.select("entry_id"), [(n,) for n in range(395)])
    assert get_join_strategies(written_plans, "entry_id") == {"ShuffledHashJoin"}
    num_partitions = max(40, spark.sparkContext.defaultParallelism)
    assert set(get_shuffle_partition_counts("".join(written_plans), "entry_id")) == {
        num_partitions
    }


def test_overtime_aggregation_sizes_partitions_by_row_count(run, monkeypatch):
    monkeypatch.setattr(joins, "ENTRIES_PER_TASK", 50)
    entries = make_approved_entries(
        "employee_id hours", *((n // 2, 31) for n in range(1000))
    )
    overtime = run("rolling_overtime", src_timesheet_entries=entries)
    num_partitions = max(20, overtime.sparkSession.sparkContext.defaultParallelism)
    assert (
        get_shuffle_partition_counts(get_physical_plan(overtime), "employee_id")[0]
        == num_partitions
    )
    assert_same_rows(
        overtime.select("employee_id", "week_hours"), [(n, 62) for n in range(500)]
    )


def test_skewed_employee_hours_are_preaggregated_before_repartition(spark, tmp_path):
    rows = [
        (max(n % 9, 5), f"2024-05-{n % 20 + 1:02}", n % 700 / 100 or None)
        for n in range(2000)
    ]
    entries = make_approved_entries("employee_id entry_date hours", *rows)
    source = write_source(tmp_path, src_timesheet_entries=entries + entries[::3])
    overtime = QUERIES["rolling_overtime"](spark, source)
    repartition_subplan = get_physical_plan(overtime).partition("REPARTITION_BY_NUM")[2]
    assert "HashAggregate(keys=[employee_id" in repartition_subplan
    assert_matches_sql(overtime, defining_sql(QUERIES["rolling_overtime"]), source)

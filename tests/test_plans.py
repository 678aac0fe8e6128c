"""Test physical plan properties that affect scalability on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hourmart.operators import history, joins
from hourmart.operators.star import Star, attach_employee_version
from hourmart.plans import marts, steps
from hourmart.quality import queries as quality
from hourmart.registry import QUERIES
from hourmart.reports import queries as reports
from hourmart.sources.readers import read_sources
from hourmart.sources.schemas import STAR_SOURCES
from hourmart.storage.tables import Table
from tests import small_firm
from tests.helpers import assert_same_rows, write_source

READ_ONLY_MODULES = {module.__name__ for module in (steps, quality, reports)}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def nothing_fits_a_broadcast(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 1000)


@pytest.fixture
def small_partitions(nothing_fits_a_broadcast, setting):
    """Lower the AQE partition coalescing and skew thresholds to suit the test data size."""
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    setting("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ in READ_ONLY_MODULES],
)
def test_plan_has_no_broadcast_cross_join_or_python_execution(
    spark, messy_source, name
):
    plan = get_physical_plan(QUERIES[name](spark, messy_source))
    assert not re.search(
        "Broadcast|CartesianProduct|EvalPython|InPandas|ExistingRDD", plan
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_star_fact_pushes_down_filters_and_prunes_columns(spark, messy_source):
    plan = get_physical_plan(
        Star.derive(*read_sources(spark, messy_source, *STAR_SOURCES)).fact
    )
    assert re.search(r"EqualTo\(is_approved,true\)[^]]*IsNotNull\(employee_id\)", plan)
    assert not re.search("created_at|entry_id|full_name|project_name", plan)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_month_filter_is_pushed_down_to_scan(spark, messy_source):
    plan = get_physical_plan(steps.monthly_hours(spark, messy_source, 202402))
    assert (
        "GreaterThanOrEqual(entrydate,2024-02-01), LessThanOrEqual(entrydate,2024-02-29)"
        in plan
    )
    fact_df = marts.publish_star_fact(spark, messy_source).where(
        "report_month = DATE '2024-10-01'"
    )
    assert re.search(r"PartitionFilters: \[[^]]*2024-10-01", get_physical_plan(fact_df))


@pytest.mark.usefixtures("small_partitions")
def test_join_summary_uses_skew_join_when_followed_by_aggregation(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    summary_df = df.groupBy("key").agg(F.min("id").alias("first"))
    result_df = (
        joins.join_summary(df, summary_df, ["key"])
        .groupBy("key")
        .agg(F.expr("sum(id - first)"))
    )
    assert len(result_df.collect()) == 60_001
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.usefixtures("small_partitions")
def test_star_fact_balances_skewed_employee_and_project_keys(spark):
    entries_df = spark.range(180_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5003) AS project_id",
        "if(id % 3 = 1, 0, id % 4999) AS employee_id",
        "DATE '2024-01-01' + int(id % 700) AS entry_date",
        "CAST(pmod(hash(id), 1200) / 100 AS decimal(9,2)) AS hours",
        "hours AS hourly_rate_usd",
        "true AS is_billable",
        "true AS is_approved",
    )
    versions_df = spark.range(4999).selectExpr(
        "id AS employee_version_id",
        "id AS employee_id",
        "TIMESTAMP_NTZ '2020-01-01' AS valid_from",
        "TIMESTAMP_NTZ '2030-01-01' AS valid_to",
    )
    projects_df = spark.range(5003).selectExpr(
        "id AS project_id", "id AS client_id", "id AS office_id", "0 AS budget_usd"
    )
    star = Star.derive(entries_df, versions_df, projects_df)
    assert (
        largest_task_share(attach_employee_version(entries_df, star.dim_employee))
        < 0.15
    )
    assert largest_task_share(star.fact) < 0.15


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicate_rows_and_matches_unsalted_join(
    spark, setting, how
):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", 32)
    skewed_df = spark.range(90_000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END AS key"
    )
    lookup_df = spark.range(1000).selectExpr(
        "int(nullif(id % 500, 7)) AS key", "id AS value"
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert largest_task_share(joined_df) < 0.2


def test_star_derive_triggers_no_spark_jobs(spark, messy_source):
    source_dfs = read_sources(spark, messy_source, *STAR_SOURCES)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "deriving")
    try:
        Star.derive(*source_dfs)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert not sc.statusTracker().getJobIdsForGroup("deriving")


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_star_fact_is_correct_with_150_hot_employee_keys(spark, setting, tmp_path):
    setting("spark.sql.shuffle.partitions", 200)
    employees = [{"employee_id": n, "employee_version_id": n} for n in range(150)]
    entries = [{**small_firm.ENTRIES[4], "employee_id": n} for n in [*range(150), None]]
    for _ in range(3):
        source = write_source(tmp_path, src_timesheet_entries=entries * 5)
    versions = [{**small_firm.VERSIONS[2], **employee} for employee in employees]
    write_source(tmp_path, src_employees=versions, src_projects=small_firm.PROJECTS)
    fact_df = marts.fct_timesheet_monthly(spark, source)
    assert_same_rows(
        fact_df.select("employee_key", "total_hours"), [(n, 360) for n in range(150)]
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    "name",
    ["compare_snapshot_to_star", "employee_utilization", "missing_timesheet_weeks"],
)
def test_date_range_filter_is_pushed_down_to_entry_scan(spark, messy_source, name):
    plan = get_physical_plan(QUERIES[name](spark, messy_source))
    assert re.search(
        r"GreaterThanOrEqual\(entry_date,[^]]*LessThanOrEqual\(entry_date,", plan
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_changed_month_filters_are_pushed_down_to_entry_scan(
    spark, small_source, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        Table,
        "replace_partitions",
        lambda *args: plans.append(get_physical_plan(args[1])),
    )
    date_change = small_firm.make_change_record(1, "update", 5, entry_date="2025-02-03")
    QUERIES["refresh_changed_months"](spark, small_source(entry_changes=[date_change]))
    for start, end in ("2024-11-01", "2024-11-30"), ("2025-02-01", "2025-02-28"):
        date_filter = (
            f"GreaterThanOrEqual(entry_date,{start}),LessThanOrEqual(entry_date,{end})"
        )
        assert date_filter in plans[0]


def test_attach_effective_version_handles_20000_overlapping_versions_of_one_employee(
    spark,
):
    versions_df = spark.range(40_000).selectExpr(
        "id % 20000 AS employee_version_id",
        "1L AS employee_id",
        "CAST(DATE '1960-01-01' + int(id % 20000) AS timestamp_ntz) AS valid_from",
        "if(id % 2 = 0, NULL, valid_from + INTERVAL 1 DAY) AS valid_to",
    )
    days_df = spark.createDataFrame(
        [(-1,), (0,), (777,), (19_999,), (20_000,)], "day int"
    )
    entries_df = days_df.selectExpr(
        "day", "1L AS employee_id", "DATE '1960-01-01' + day AS entry_date"
    )
    actual_df = history.attach_effective_version(
        entries_df, versions_df, "employee_version_id"
    )
    assert_same_rows(
        actual_df.select("day", "employee_version_id"),
        [(-1, None), (0, 0), (777, 777), (19_999, 19_999), (20_000, 19_998)],
    )

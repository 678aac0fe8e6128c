"""Tests for published table reads during successful, failed and repeated writes."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hourmart.storage.files import Folder
from hourmart.storage.scratch import materialize, shared_folder
from hourmart.storage.tables import Table, Warehouse, partition_values
from tests.helpers import assert_same_rows

ROWS = [(1, 202401), (2, 202402), (3, None)]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "id int, month int")


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("work")
    table.replace(rows(*ROWS), "month")
    return table


def test_unpublished_table_cannot_be_read(warehouse):
    assert not warehouse.table("work").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.read("work")


def test_reader_keeps_snapshot_after_replace(table, rows):
    snapshot_df = table.read()
    table.replace(rows((9, 202409)), "month")
    assert_same_rows(snapshot_df, ROWS)
    assert_same_rows(table.read(), [(9, 202409)])


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    failing_df = spark.range(4000, numPartitions=4).selectExpr(
        "int(if(id = 3999, raise_error('stop'), id)) AS id", "202401 AS month"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert_same_rows(table.read(), ROWS)
    table.replace(rows((9, 202409)))
    assert_same_rows(table.read(), [(9, 202409)])


def test_staged_replacement_is_not_visible_until_commit(table, rows):
    with table.replacing(rows((9, 202409)), "month") as staged_df:
        assert_same_rows(staged_df, [(9, 202409)])
        assert_same_rows(table.read(), ROWS)
    assert_same_rows(table.read(), [(9, 202409)])


def test_conflicting_commit_is_rejected(table, rows):
    with pytest.raises(FileExistsError), table.replacing(rows((8, 202408))):
        table.replace(rows((9, 202409)))
    assert_same_rows(table.read(), [(9, 202409)])


def test_partitions_are_replaced_cleared_or_left_untouched(table, rows):
    untouched_folders = [
        folder for folder in table.folders() if folder.endswith("=202401")
    ]
    table.replace_partitions(
        rows((4, 202402), (5, 202403)), "month", [202402, 202403, None]
    )
    assert_same_rows(table.read(), [(1, 202401), (4, 202402), (5, 202403)])
    assert set(untouched_folders) < set(table.folders())


def test_unused_folders_contain_exactly_the_unreferenced_files(table, rows):
    table.replace(rows(*ROWS), "month")
    table.replace_partitions(rows((4, 202402)), "month", [202402])
    all_files = set(Path(table.path).rglob("*.parquet"))
    unused_files = {
        file
        for folder in table.unused_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert len(unused_files) == 4
    assert {file.name for file in all_files - unused_files} == {
        Path(uri).name for uri in table.read().inputFiles()
    }


def test_partition_values_match_stored_partitions(table):
    values = partition_values(table.read().filter("id > 1"), "month")
    assert_same_rows(table.read_partitions(values), ROWS[1:])


def test_rows_outside_target_partitions_are_rejected(table, rows):
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(rows((4, 202401)), "month", [202402])
    assert_same_rows(table.read(), ROWS)


def test_schema_mismatch_is_rejected(table, rows):
    with pytest.raises(ValueError, match="laid out"):
        table.replace_partitions(
            rows((4, 202401)).withColumn("id", F.lit("x")), "month", [202401]
        )


def test_path_is_not_treated_as_glob_pattern(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "marts [1] {a,b} 5%*"))
    assert_same_rows(warehouse.publish("work", rows(*ROWS), "month"), ROWS)


def test_empty_table_preserves_schema(table, rows):
    table.replace(rows(), "month")
    assert table.read().dtypes == [("id", "int"), ("month", "int")]
    assert table.read().count() == 0


def test_appends_accumulate_rows_and_record_run_id(warehouse, rows):
    table = warehouse.table("log")
    table.append(rows(ROWS[0]), run_id="first")
    table.append(rows(*ROWS[1:]), run_id="second")
    assert_same_rows(table.read(), ROWS)
    assert table.last_run_id() == "second"


def test_compaction_preserves_rows_and_last_run_id(spark, warehouse):
    table = warehouse.table("log")
    for run in range(12):
        table.append(spark.range(run, run + 1, numPartitions=1), run_id=f"run-{run}")
    table.compact()
    assert (len(table.read().inputFiles()), table.last_run_id()) == (1, "run-11")
    assert_same_rows(table.read(), spark.range(12))


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(table, rows):
    for row_id in range(3):
        table.append(rows((row_id, 202402), (row_id, None)), partition_by="month")
    rows_before, (january_folder,) = table.read().collect(), [
        f for f in table.folders() if "=202401" in f
    ]
    table.compact()
    compacted_folders = table.folders()
    assert_same_rows(table.read(), rows_before)
    assert len(table.read().inputFiles()) == 3 and january_folder in compacted_folders
    table.compact()
    assert table.folders() == compacted_folders


def test_compaction_splits_large_partition_by_target_file_size(spark, warehouse):
    table = warehouse.table("large")
    for batch_id in range(6):
        incompressible_df = spark.range(0, 20_000, 1, 1).selectExpr(
            f"xxhash64(id, {batch_id}) AS id", "1 AS month"
        )
        table.append(incompressible_df, partition_by="month")
    table.compact(file_bytes=400_000)
    assert (len(table.read().inputFiles()), table.read().count()) == (3, 120_000)


def test_catalog_entry_reflects_every_commit(spark, warehouse, table, rows):
    table.expose("marts.work")
    reader_session = spark.newSession()
    assert_same_rows(reader_session.table("marts.work"), ROWS)
    reopened_table = Table(spark, table.path)
    reopened_table.replace_partitions(rows((4, 202402)), "month", [202402, 202401])
    assert_same_rows(reader_session.table("marts.work"), reopened_table.read())
    reopened_table.replace(rows(), "month")
    assert reader_session.table("marts.work").dtypes == reopened_table.read().dtypes
    assert reader_session.table("marts.work").isEmpty()


def test_latest_manifest_is_found_without_directory_listing(spark, table, monkeypatch):
    manifest_dir = Path(table.path, "manifests")
    base_manifest = json.loads(next(manifest_dir.glob("*.json")).read_text())
    for version in range(2, 1001):
        manifest = {**base_manifest, "number": version, "run_id": str(version)}
        (manifest_dir / f"{version:010}.json").write_text(json.dumps(manifest))
    monkeypatch.delattr(Folder, "_children")
    assert Table(spark, table.path).last_run_id() == table.last_run_id() == "1000"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert_same_rows(materialized_df, spark.range(5))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def unconfigured_session(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "k8s://https://host:443"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(unconfigured_session(master))


@pytest.mark.parametrize("master", ["local", "local[4]", "local-cluster[2,1,1024]"])
def test_local_master_creates_and_reuses_checkpoint_dir(master):
    session = unconfigured_session(master)
    assert Path(shared_folder(session)).is_dir()
    assert shared_folder(session) == shared_folder(session)

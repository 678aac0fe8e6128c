"""Parquet tables with atomic commits and snapshot reads.

Spark's overwrite mode deletes before it writes, so a failure loses the table. Here each load is
written to a new folder and becomes visible only when a manifest that lists it is committed:

    <table>/data/load=<id>/[<column>=<value>/]*.parquet
    <table>/manifests/<number>.json

Files are never modified or deleted. An interrupted load leaves an unreferenced folder, and readers
keep the snapshot they started with. Each table must have only one writer at a time.
"""

import json
import logging
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourmart.storage.catalog import NULL_PARTITION, create_or_alter_view
from hourmart.storage.files import Folder, escape_pattern
from hourmart.storage.scratch import scratch_path

logger = logging.getLogger(__name__)

FILE_BYTES = 128 << 20
LOADS_PER_MERGE = 16


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format and its read/write options."""

    name: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)


PARQUET = FileFormat()


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version. Number 0 means the table has never been published."""

    number: int = 0
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    run_id: str | None = None
    view: str | None = None
    published_at: str = ""


class Table:
    """A published table, optionally partitioned by a low-cardinality date or integer column.

    A write may include a `run_id`, which is committed atomically with the data. A restarted job
    compares it with `last_run_id` to skip completed work.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ):
        self.spark = spark
        self.path = path
        self._format = file_format
        self._data = f"{path}/data"
        self._manifests = Folder(spark, f"{path}/manifests")
        self._last_seen = Manifest()

    def exists(self) -> bool:
        return self._current().number > 0

    def last_run_id(self) -> str | None:
        return self._current().run_id

    def published_at(self) -> str:
        """Return the ISO timestamp of the latest commit, or an empty string if there is none."""
        return self._current().published_at

    def folders(self) -> list[str]:
        """Return the data folders of the current version."""
        return [f"{self._data}/{folder}" for folder in self._published().folders]

    def unused_folders(self) -> list[str]:
        """Return data folders outside the current version: superseded, aborted or in progress."""
        active_folders = set(self._current().folders)
        partitioned_loads = {
            folder.partition("/")[0]
            for folder in active_folders
            if _partition_of(folder)
        }
        folders = set(Folder(self.spark, self._data).names()) - partitioned_loads
        folders.update(*map(self._partition_folders, partitioned_loads))
        return sorted(f"{self._data}/{folder}" for folder in folders - active_folders)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self._scan(self._published())

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the partitions matching `values`, without listing files in other partitions."""
        current = self._published()
        partitions = _partition_names(current.partition_by, values)
        folders = [
            folder for folder in current.folders if _partition_of(folder) in partitions
        ]
        return self._scan(replace(current, folders=folders))

    def read_or_empty(self, template_df: DataFrame) -> DataFrame:
        """Read the table if it exists, else return an empty DataFrame with `template_df`'s schema."""
        current = self._current()
        return (
            self._scan(current)
            if current.number
            else empty_frame(self.spark, template_df.schema)
        )

    def replace(
        self, df: DataFrame, partition_by: str | None = None, run_id: str | None = None
    ) -> None:
        """Atomically overwrite the whole table."""
        self._publish(self._stage(df, partition_by, run_id))

    @contextmanager
    def replacing(
        self, df: DataFrame, partition_by: str | None = None
    ) -> Iterator[DataFrame]:
        """Stage an overwrite, yield it for validation, and publish it unless the block raises."""
        manifest = self._stage(df, partition_by, None)
        yield self._scan(manifest)
        self._publish(manifest)

    def append(
        self, df: DataFrame, run_id: str | None = None, partition_by: str | None = None
    ) -> None:
        """Append rows without modifying existing data."""
        self._amend(df, partition_by, None, run_id)

    def replace_partitions(
        self, df: DataFrame, column: str, values: Iterable, run_id: str | None = None
    ) -> None:
        """Atomically overwrite the partitions matching `values`, leaving all others untouched.

        A listed partition that has no rows in `df` is cleared.
        """
        self._amend(df, column, _partition_names(column, values), run_id)

    def expose(self, view: str) -> None:
        """Register the table as a persistent catalog view that is updated on every commit."""
        manifest = self._successor()
        self._point(view, manifest)
        if view != manifest.view:
            self._publish(replace(manifest, view=view))

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Compact only the partitions that have more files than their size requires."""
        if file_bytes < 1:
            raise ValueError("The file size must be positive")
        manifest = self._successor()
        marker = f"compacted{file_bytes}"
        file_counts, folders_to_compact = {}, []
        for partition, folders in _group_folders(
            manifest.folders, _partition_of
        ).items():
            # Compaction shrinks the data, which must not trigger another compaction.
            if list(map(_get_merge_marker, folders)) == [marker]:
                continue
            sizes = [
                size for folder in folders for size in self._folder(folder).file_sizes()
            ]
            if len(sizes) > (num_files := math.ceil(sum(sizes) / file_bytes)):
                file_counts[partition.partition("=")[2]] = num_files
                folders_to_compact += folders
        if folders_to_compact:
            df = self._scan(replace(manifest, folders=folders_to_compact))
            self._rewrite(
                manifest,
                folders_to_compact,
                _repartition_for_write(df, manifest.partition_by, file_counts),
                marker,
            )

    def merge_loads(self, merge_fn: Callable[[DataFrame], DataFrame]) -> None:
        """Run tiered compaction to limit the number of folders in an append-only table.

        Once a partition has `LOADS_PER_MERGE` loads at the same merge level, `merge_fn` combines
        their rows into one load. Each row is thus rewritten only a logarithmic number of times.
        """
        manifest = self._successor()
        for marker, tier_folders in _group_folders(
            manifest.folders, _get_merge_marker
        ).items():
            partition_groups = _group_folders(tier_folders, _partition_of).values()
            if folders_to_merge := [
                folder
                for group in partition_groups
                if len(group) >= LOADS_PER_MERGE
                for folder in group
            ]:
                df = merge_fn(self._scan(replace(manifest, folders=folders_to_merge)))
                self._rewrite(manifest, folders_to_merge, df, f"{marker}m")
                return self.merge_loads(merge_fn)

    def _rewrite(
        self, manifest: Manifest, folders: list[str], df: DataFrame, marker: str
    ) -> None:
        retained_folders = sorted(set(manifest.folders) - set(folders))
        self._publish(
            replace(
                manifest,
                folders=retained_folders
                + self._save(df, manifest.partition_by, marker),
            )
        )

    def _successor(self) -> Manifest:
        current = self._published()
        return replace(current, number=current.number + 1)

    def _stage(
        self, df: DataFrame, partition_by: str | None, run_id: str | None
    ) -> Manifest:
        version = self._current().number + 1
        folders = self._write(df, partition_by)
        return Manifest(version, df.schema.jsonValue(), partition_by, folders, run_id)

    def _amend(
        self,
        df: DataFrame,
        partition_by: str | None,
        replaced_partitions: set[str] | None,
        run_id: str | None,
    ) -> None:
        current = self._current()
        if current.number:
            existing_layout = (
                StructType.fromJson(current.schema).simpleString(),
                current.partition_by,
            )
            incoming_layout = (df.schema.simpleString(), partition_by)
            if incoming_layout != existing_layout:
                raise ValueError(
                    f"{self.path} is laid out as {existing_layout}, not as {incoming_layout}"
                )
        new_folders, retained_folders = self._write(df, partition_by), current.folders
        if replaced_partitions is not None:
            if (
                unexpected_partitions := {
                    _partition_of(folder) for folder in new_folders
                }
                - replaced_partitions
            ):
                raise ValueError(
                    f"Rows lie outside the partitions to replace: {sorted(unexpected_partitions)}"
                )
            retained_folders = [
                folder
                for folder in retained_folders
                if _partition_of(folder) not in replaced_partitions
            ]
        schema = df.schema.jsonValue()
        self._publish(
            Manifest(
                current.number + 1,
                schema,
                partition_by,
                retained_folders + new_folders,
                run_id,
            )
        )

    def _write(self, df: DataFrame, partition_by: str | None) -> list[str]:
        # Rebalancing splits large partitions across tasks and writes small ones as a single file.
        rebalanced_df = df.hint("rebalance", partition_by) if partition_by else df
        return self._save(rebalanced_df, partition_by)

    def _save(
        self, df: DataFrame, partition_by: str | None, marker: str = ""
    ) -> list[str]:
        load = f"load={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"
        load += f"_{marker}" if marker else ""
        writer = df.write.format(self._format.name).options(**self._format.options)
        writer.save(f"{self._data}/{load}", partitionBy=partition_by)
        return self._partition_folders(load) if partition_by else [load]

    def _partition_folders(self, load: str) -> list[str]:
        return [f"{load}/{name}" for name in self._folder(load).names()]

    def _folder(self, folder: str) -> Folder:
        return Folder(self.spark, f"{self._data}/{folder}")

    def _scan(self, manifest: Manifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        if not manifest.folders:
            return empty_frame(self.spark, schema)
        paths = [
            escape_pattern(f"{self._data}/{folder}") for folder in manifest.folders
        ]
        return self.spark.read.load(
            paths,
            self._format.name,
            schema,
            basePath=self._data,
            **self._format.options,
        ).select(*schema.names)

    def _current(self) -> Manifest:
        """Find the latest manifest by exponential search. Gapless numbering avoids a listing."""
        manifest = self._last_seen
        version, step = manifest.number, 1
        while self._manifests.has(_manifest_name(version + step)):
            version, step = version + step, step * 2
        while step := step // 2:
            if self._manifests.has(_manifest_name(version + step)):
                version += step
        if version != manifest.number:
            manifest_data = json.loads(
                self._manifests.read_text(_manifest_name(version))
            )
            manifest = self._last_seen = Manifest(**manifest_data)
        return manifest

    def _published(self) -> Manifest:
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return current

    def _publish(self, manifest: Manifest) -> None:
        now = datetime.now(timezone.utc).isoformat(timespec="microseconds")
        manifest = replace(
            manifest, view=manifest.view or self._last_seen.view, published_at=now
        )
        self._manifests.create_text(
            _manifest_name(manifest.number), json.dumps(asdict(manifest))
        )
        self._last_seen = manifest
        if manifest.view:
            self._point(manifest.view, manifest)
        logger.info("Published version %d of %s", manifest.number, self.path)

    def _point(self, view: str, manifest: Manifest) -> None:
        create_or_alter_view(
            self.spark,
            view,
            StructType.fromJson(manifest.schema),
            self._data,
            manifest.folders,
        )


class Warehouse:
    """A folder of published tables. `root` defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch_path(spark, "warehouse")

    def table(self, name: str, file_format: FileFormat = PARQUET) -> Table:
        return Table(self.spark, f"{self.root}/{name}", file_format)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and read back the published data."""
        table = self.table(name)
        table.replace(df, partition_by)
        return table.read()


def publish_view(name: str, df: DataFrame) -> None:
    """Register `df` as the temporary view `name`, without writing any data."""
    df.createOrReplaceTempView(name)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def partition_values(df: DataFrame, column: Column | str) -> list[str | None]:
    """Collect the distinct values of a partition column, formatted as in folder names."""
    values_df = (
        df.select(column).toDF("value").distinct().select(F.col("value").cast("string"))
    )
    return [row.value for row in values_df.collect()]


def _partition_names(column: str, values: Iterable) -> set[str]:
    return {
        f"{column}={NULL_PARTITION if value is None else value}" for value in values
    }


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def _get_merge_marker(folder: str) -> str:
    """Return the load name's suffix, which records its merge level or compaction file size."""
    return folder.partition("/")[0].partition("_")[2]


def _manifest_name(number: int) -> str:
    return f"{number:010}.json"


def _group_folders(
    folders: list[str], key: Callable[[str], str]
) -> dict[str, list[str]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[key(folder)].append(folder)
    return groups


def _repartition_for_write(
    df: DataFrame, partition_by: str | None, file_counts: dict[str, int]
) -> DataFrame:
    """Repartition so that each partition value is written to at most `file_counts[value]` files."""
    if not partition_by:
        return df.repartition(sum(file_counts.values()))
    file_ranges = zip(
        file_counts, accumulate(file_counts.values(), initial=0), file_counts.values()
    )
    map_entries = ", ".join(
        f"'{value}', array({offset}, {count})" for value, offset, count in file_ranges
    )
    range_expr = (
        f"map({map_entries})[coalesce(string({partition_by}), '{NULL_PARTITION}')]"
    )
    # Salt the hash with the Spark partition ID so that duplicate rows don't all go to one file.
    file_id = F.expr(
        f"int({range_expr}[0] + pmod(xxhash64(*, spark_partition_id()), {range_expr}[1]))"
    )
    assigned_df = df.select(F.struct("*").alias("row"), file_id.alias("file"))
    return assigned_df.repartitionById(sum(file_counts.values()), "file").select(
        "row.*"
    )

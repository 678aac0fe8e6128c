"""Helpers for running Python code in Spark tasks on Arrow batches of bounded size."""

import io
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.storage.files import Folder
from hourmart.storage.scratch import scratch_path

PACKAGE_DIR = Path(__file__).resolve().parents[1]
PACKAGE_ARCHIVE = "hourmart-tasks.zip"

# Text is processed in slices of about this size, regardless of Spark's batch size.
SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]

_SHIP_PACKAGE_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors, once per application."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        is_shipped = any(path.endswith(PACKAGE_ARCHIVE) for path in sc.listFiles)
        # If the package is not a directory, it came from an archive Spark has already distributed.
        if PACKAGE_DIR.is_dir() and not is_shipped:
            folder = Folder(spark, scratch_path(spark, "code"))
            folder.create(PACKAGE_ARCHIVE, _zip_package())
            sc.addPyFile(f"{folder.path}/{PACKAGE_ARCHIVE}")


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, each exceeding `SLICE_BYTES` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    split_indices = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES)) + 1
    for bounds in pairwise([0, *split_indices.tolist(), len(texts)]):
        yield slice(*bounds)
        _release_memory()


def iter_text_batches(batches: Batches) -> Batches:
    """Split `batches` into smaller batches based on the byte size of the `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


def make_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `compute` to slices of a text column.

    `compute` is broadcast, so each Python worker loads it once and reuses its cached state across
    the tasks of a job.
    """
    ship_package(spark)
    compute_broadcast = spark.sparkContext.broadcast(compute)

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                compute_broadcast.value(texts[row_slice])
                for row_slice in iter_text_slices(texts)
            ]
        )

    return apply_to_slices


def map_batches(
    df: DataFrame, compute: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: compute(batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each group of rows. The caller must ensure group sizes are bounded."""
    ship_package(df.sparkSession)

    def apply_to_group(group: pa.Table) -> pa.Table:
        result = compute(group)
        if group.get_total_buffer_size() > SLICE_BYTES:
            _release_memory()
        return result

    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def make_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return make_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length `lists` to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def _release_memory() -> None:
    """Release unused memory to the OS. Reused Spark workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
        for module in sorted(PACKAGE_DIR.rglob("*.py")):
            archive.write(module, module.relative_to(PACKAGE_DIR.parent))
    return buffer.getvalue()

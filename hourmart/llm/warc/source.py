"""The `warc` data source.

The reader parses each record's headers first and evaluates pushed-down filters on them. The block
is decompressed and decoded only if the record matches and the schema includes a content column.
"""

import io
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourmart.llm.tasks import ship_package
from hourmart.llm.warc import records
from hourmart.llm.warc.files import (
    SPLITS_SUFFIX,
    Range,
    resolve_filesystem,
    plan_partitions,
)
from hourmart.llm.warc.predicates import (
    HEADER_COLUMNS,
    get_header_value,
    evaluate_filter,
    is_header_filter,
)

# `headers` has the remaining fields by lower-case name. `file` and `offset` locate the record.
COLUMN_TYPES = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "long",
    "headers": "map<string, string>",
    "http_head": "string",
    "payload": "binary",
    "file": "string",
    "offset": "long",
}
REQUIRED_COLUMNS = "record_type", "record_id", "date"
_PROMOTED_HEADERS = {field.lower() for field in HEADER_COLUMNS.values()}

BATCH_BYTES = 4 << 20
BATCH_ROWS = 2048
BUFFER_BYTES = 1 << 18
TEMP_FILE_PREFIX = "_draft-"


def read_warc(
    spark: SparkSession,
    path: str,
    *columns: str,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read an archive, or all archives under a directory, selecting `columns` (default: all).

    Spark doesn't push column pruning down to Python sources, so omit `payload` and `http_head` here
    to skip block decoding. Predicates on header columns in `where` are pushed down to the scan. The
    `maxPartitionBytes` option sets the partition size, and a payload keeps its HTTP compression if
    it would exceed `maxInflatedBytes`. Missing fields are null, and a corrupt archive fails the job
    with an error that names the file.
    """
    _register_data_source(spark)
    schema = ", ".join(
        f"{name} {COLUMN_TYPES[name]}" for name in columns or COLUMN_TYPES
    )
    df = (
        spark.read.format(WarcSource.name())
        .schema(schema)
        .options(**options)
        .load(path)
    )
    # Spark 4.1 reuses the filters last pushed to a Python source for all later queries on the same
    # DataFrame, which would drop rows. A filter it treats as non-deterministic blocks more pushdown.
    return df.where(where).where(F.spark_partition_id() >= 0)


def write_warc(df: DataFrame, path: str, **options) -> None:
    """Append one record per row to the directory `path`. Files appear only after all tasks succeed.

    `df` uses the `read_warc` schema, but only `REQUIRED_COLUMNS` must be present and non-null;
    unknown columns are ignored. Options: `compressionLevel` (0 for uncompressed files),
    `maxFileBytes`, and `splitBytes`, the interval between offsets where a reader may split a file.
    """
    _register_data_source(df.sparkSession)
    columns = [
        df[name].cast(dtype)
        for name, dtype in COLUMN_TYPES.items()
        if name in df.columns
    ]
    df.select(*columns).write.format(WarcSource.name()).options(**options).mode(
        "append"
    ).save(path)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only ever added to")
        return WarcWriter(self.options)


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._schema, self._path = schema, options["path"]
        self._partition_bytes = int(options.get("maxPartitionBytes", 32 << 20))
        self._max_inflated = int(
            options.get("maxInflatedBytes", records.MAX_INFLATED_BYTES)
        )
        self._shows_content = not {"http_head", "payload"}.isdisjoint(schema.names)
        self._filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        self._filters = list(filter(is_header_filter, filters))
        return [condition for condition in filters if not is_header_filter(condition)]

    def partitions(self) -> list[InputPartition]:
        return list(
            map(InputPartition, plan_partitions(self._path, self._partition_bytes))
        )

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for file_range in partition.value:
            for record in self._scan(file_range):
                rows.append(
                    _record_to_row(record, self._max_inflated)
                    | {"file": file_range.path}
                )
                batch_bytes += len(rows[-1].get("payload", b""))
                if batch_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _scan(self, file_range: Range) -> Iterator[records.Record]:
        filesystem, _ = resolve_filesystem(self._path)
        scan = (
            records.scan_gzip if file_range.path.endswith(".gz") else records.scan_plain
        )
        with io.BufferedReader(
            filesystem.open_input_file(file_range.path), BUFFER_BYTES
        ) as stream:
            stream.seek(file_range.start)
            try:
                for record in scan(stream, file_range.end, self._needs_block):
                    if record.block is not None or self._is_wanted(record.headers):
                        yield record
            except (records.WarcError, zlib.error) as exc:
                location = f"{file_range.path} near byte {stream.tell()}"
                raise records.WarcError(f"{location}: {exc}") from exc

    def _is_wanted(self, headers: records.Headers) -> bool:
        return all(evaluate_filter(condition, headers) for condition in self._filters)

    def _needs_block(self, headers: records.Headers) -> bool:
        return self._shows_content and self._is_wanted(headers)


@dataclass
class _WarcCommitMessage(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes hidden temporary files per task attempt and commits only one attempt per task."""

    def __init__(self, options: Mapping[str, str]):
        self._path = options["path"]
        self._level = int(options.get("compressionLevel", 1))
        self._file_bytes = int(options.get("maxFileBytes", 1 << 30))
        self._split_bytes = int(options.get("splitBytes", 8 << 20))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        encoded = (self._encode(row) for batch in batches for row in batch.to_pylist())
        # Each file consumes records from the shared iterator until it reaches the size limit.
        return _WarcCommitMessage(
            [name for first in encoded for name in self._fill(chain([first], encoded))]
        )

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(
                f"{output_dir}/{TEMP_FILE_PREFIX}{name}", f"{output_dir}/{name}"
            )

    def _fill(self, encoded: Iterator[bytes]) -> list[str]:
        """Write one archive, plus a splits sidecar if needed, and return the file names."""
        filesystem, output_dir = resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        name = f"{uuid4().hex}.warc{'.gz' if self._level else ''}"
        temp_path = f"{output_dir}/{TEMP_FILE_PREFIX}{name}"
        splits = [0]
        bytes_written = 0
        with filesystem.open_output_stream(temp_path, None, BUFFER_BYTES) as archive:
            for record in encoded:
                if bytes_written - splits[-1] >= self._split_bytes:
                    splits.append(bytes_written)
                bytes_written += archive.write(record)
                if bytes_written >= self._file_bytes:
                    break
        if not splits[1:]:
            return [name]
        with filesystem.open_output_stream(temp_path + SPLITS_SUFFIX) as splits_file:
            splits_file.write("\n".join(map(str, splits[1:])).encode())
        return [name + SPLITS_SUFFIX, name]

    def _encode(self, row: dict) -> bytes:
        if any(row.get(name) is None for name in REQUIRED_COLUMNS):
            raise ValueError(f"Every record needs {', '.join(REQUIRED_COLUMNS)}")
        promoted = {field: row.get(name) for name, field in HEADER_COLUMNS.items()}
        extra = [
            pair
            for pair in row.get("headers") or []
            if pair[0].lower() not in _PROMOTED_HEADERS
        ]
        fields = promoted | dict(extra) | {"Content-Length": None}
        record = records.encode_record(
            {field: value for field, value in fields.items() if value is not None},
            (row.get("http_head") or "").encode() + (row.get("payload") or b""),
        )
        return (
            records.encode_gzip_member(record, self._level) if self._level else record
        )


def _record_to_row(record: records.Record, max_inflated: int) -> dict:
    row = {name: get_header_value(record.headers, name) for name in HEADER_COLUMNS}
    row["headers"] = [
        pair for pair in record.headers.items() if pair[0] not in _PROMOTED_HEADERS
    ]
    row["offset"] = record.offset
    if record.block is not None:
        parts = records.split_block(record.headers, record.block, max_inflated)
        row["http_head"], row["payload"] = parts
    return row


def _register_data_source(spark: SparkSession) -> None:
    ship_package(spark)
    # Spark rejects a source that implements filter pushdown unless this is enabled.
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)

"""Batch and streaming readers for the source tables.

A `source` is either a directory containing `<table>.parquet` (a file or a directory of files) for
each table, or `catalog:<database>` for tables registered in the session catalog.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hourmart.session import run_concurrently
from hourmart.sources.schemas import SCHEMAS, schema_of

CATALOG_PREFIX = "catalog:"
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


class SourceSchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def read_source(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return read_sources(spark, source, table)[0]


def read_sources(spark: SparkSession, source: str, *tables: str) -> list[DataFrame]:
    """Read several source tables after validating them against their declared schemas.

    Otherwise, the Parquet reader would fill a missing column with nulls, so data quality checks
    would silently pass and reports would be empty.
    """
    _validate_schemas(spark, source, tables)
    if source.startswith(CATALOG_PREFIX):
        return [
            _read_raw_table(spark, source, table).select(*SCHEMAS[table])
            for table in tables
        ]
    return [
        spark.read.schema(schema_of(table)).parquet(f"{source}/{table}.parquet")
        for table in tables
    ]


def stream_source(
    spark: SparkSession, source: str, table: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read a table from a source directory as a file stream with its declared schema.

    A backlog is processed in micro-batches, whose default size scales with the number of cores.
    """
    if source.startswith(CATALOG_PREFIX):
        raise ValueError("A stream needs a source folder for files to arrive in")
    _validate_schemas(spark, source, [table])
    if bytes_per_batch is None:
        bytes_per_batch = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The braces make the path a glob, which lets the stream accept a single file too.
    return (
        spark.readStream.schema(schema_of(table))
        .option("maxBytesPerTrigger", bytes_per_batch)
        # Spark would otherwise ignore files that arrive with a modification time over a week old.
        .option("maxFileAge", "36500d")
        .parquet(f"{source}/{{{table}.parquet}}")
    )


def _read_raw_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    return spark.read.parquet(f"{source}/{table}.parquet")


def _validate_schemas(spark: SparkSession, source: str, tables: Sequence[str]) -> None:
    for table in tables:
        if table not in SCHEMAS:
            raise ValueError(
                f"{table!r} is none of the source tables: {', '.join(SCHEMAS)}"
            )
    errors_by_table = run_concurrently(
        spark, lambda table: _find_schema_mismatches(spark, source, table), tables
    )
    if any(errors_by_table):
        raise SourceSchemaError(
            "; ".join(error for errors in errors_by_table for error in errors)
        )


def _find_schema_mismatches(spark: SparkSession, source: str, table: str) -> list[str]:
    try:
        actual_types = {
            name.lower(): dtype
            for name, dtype in _read_raw_table(spark, source, table).dtypes
        }
    except AnalysisException as error:
        has_no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if has_no_files_yet:
            return []
        raise
    if spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled") == "false":
        # With NTZ inference disabled, Spark reports every timestamp as time zone aware.
        actual_types |= {
            name: "timestamp_ntz"
            for name, dtype in actual_types.items()
            if dtype == "timestamp"
        }
    return [
        f"{table}.{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in SCHEMAS[table].items()
        if actual_types.get(column) != expected_type
    ]

"""Ingest CSV extracts of entries into a typed table, quarantining invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.functions.measures import cast_decimals_to_double
from hourmart.operators.joins import anti_join
from hourmart.session import run_concurrently
from hourmart.sources.entry_files import parse_entry_lines
from hourmart.sources.readers import read_sources
from hourmart.sources.schemas import ENTRY_COLUMNS
from hourmart.storage.scratch import materialize
from hourmart.storage.tables import Warehouse

ENTRY_TABLE = "ingested_entries"
QUARANTINE_TABLE = "quarantined_lines"
FILE_TABLE = "ingested_files"


class ChangedFileError(ValueError):
    """Raised when a file has the same name as a previously loaded file but different content."""


def load_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append the lines of complete files to the entry table or the quarantine table.

    The load is idempotent: each table skips the files it already contains, so a load interrupted
    between the two writes is completed by rerunning it. A known file whose content has changed is
    skipped, and `ChangedFileError` is raised after all other files are loaded.
    """
    changed_files = _register_files(warehouse, lines)
    first_changed = changed_files.first()
    parsed = parse_entry_lines(
        anti_join(lines, changed_files, "file_name") if first_changed else lines
    )
    rows_by_table = {
        ENTRY_TABLE: parsed.filter("verdict = 'ok'").select(
            *ENTRY_COLUMNS, "file_name", "line_id"
        ),
        QUARANTINE_TABLE: parsed.filter("verdict != 'ok'").select(
            *lines.columns, "verdict"
        ),
    }

    def append_new_files(table_name: str) -> None:
        table = warehouse.table(table_name)
        df = rows_by_table[table_name]
        table.append(anti_join(df, table.read_or_empty(df), "file_name"))

    run_concurrently(warehouse.spark, append_new_files, rows_by_table)
    if first_changed:
        raise ChangedFileError(
            f"{changed_files.count()} files changed after they were loaded, such as {first_changed.file_name}"
        )


def _register_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Record checksums for new file names, and return the known files whose checksum changed."""
    table = warehouse.table(FILE_TABLE)
    checksums = materialize(
        lines.groupBy("file_name").agg(
            F.expr("bit_xor(xxhash64(line_id, line_text)) AS digest")
        )
    )
    table.append(
        checksums.join(table.read_or_empty(checksums), "file_name", "left_anti")
    )
    return checksums.join(table.read(), ["file_name", "digest"], "left_anti")


def loaded_lines(warehouse: Warehouse) -> DataFrame:
    """Return every ingested line with its validation result, and its parsed values if valid."""
    entries = warehouse.read(ENTRY_TABLE).withColumn("verdict", F.lit("ok"))
    all_lines = entries.unionByName(
        warehouse.read(QUARANTINE_TABLE), allowMissingColumns=True
    )
    return all_lines.select("line_id", "file_name", "verdict", *ENTRY_COLUMNS)


def ingest_entry_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest the source's extract lines, and return each with its validation result and values."""
    warehouse = Warehouse(spark, target)
    load_lines(warehouse, *read_sources(spark, source, "entry_file_lines"))
    return cast_decimals_to_double(loaded_lines(warehouse))

"""Helpers for building small source datasets and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hourmart.sources.schemas import SCHEMAS, schema_of

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(9,2)": pa.decimal128(9, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
}

DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table of source rows, casting dates and decimals. Omitted columns are null."""
    types = SCHEMAS[table]
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in types.items()}
    )
    typed_rows = [
        {name: _cast_value(value, types[name]) for name, value in row.items()}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def create_source_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(table, rows), schema_of(table))


def append_source_file(source: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Atomically add a file to a source table, so a running stream never reads a partial file."""
    table_dir = Path(source) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_file = table_dir / ".draft"
    pq.write_table(arrow_table(table, rows), temp_file)
    temp_file.rename(table_dir / f"{uuid4().hex}.parquet")


def write_source(source_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given rows as a source dataset and return its path. All other tables are empty."""
    for table in SCHEMAS:
        append_source_file(source_dir, table, tables.get(table, []))
    return str(source_dir)


def make_records(columns: str, *rows: Sequence) -> list[dict]:
    """Build one dict per row from whitespace-separated column names and the row's values."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_approved_entries(columns: str, *rows: tuple) -> list[dict]:
    """Build entries that default to approved and billable, with one employee, project and date."""
    defaults = {"project_id": 1, "employee_id": 1, "entry_date": "2024-05-01"}
    flags = {"is_approved": True, "is_billable": True}
    return [
        {"entry_id": entry_id, **defaults, **flags, **row}
        for entry_id, row in enumerate(make_records(columns, *rows))
    ]


def create_duckdb_connection(source: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, source: str) -> None:
    with create_duckdb_connection(source) as connection:
        expected = connection.sql(sql)
        types = [DUCKDB_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, with a small tolerance for floating-point values."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _cast_value(value, data_type: str):
    if value is not None and data_type.startswith("decimal"):
        return Decimal(str(value))
    if isinstance(value, str) and data_type in ("date", "timestamp_ntz"):
        return (date if data_type == "date" else datetime).fromisoformat(value)
    return value


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = (
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-15)
    return got == wanted

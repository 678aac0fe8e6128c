"""Read and strictly parse CSV extracts of timesheet entries.

Spark's CSV reader accepts values that the extract format forbids (exponents, short dates, amounts
that need rounding), so each field is validated against a regex before it is cast.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.sources.schemas import ENTRY_COLUMNS, SCHEMAS

HEADER_START = "entry_id,"
REQUIRED_FIELDS = ("entry_id", "project_id", "employee_id", "entry_date")

# Accepted format for each data type. Invalid calendar dates are rejected later by the cast.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
FIELD_PATTERNS = {
    "bigint": "[0-9]{1,18}",
    "decimal(9,2)": r"-?[0-9]{1,7}(\.[0-9]{1,2})?",
    "boolean": "(?i:true|t|1|false|f|0)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def read_entry_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the extracts in `input_dir` as one row per line, with the `entry_file_lines` schema.

    `file_name` is the full path and `line_id` is a 64-bit hash of the path and line number, so
    both are stable across loads. Each extract must fit in a single task's memory.
    """
    lines = spark.read.text(input_dir, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.posexplode(F.split("value", r"\r\n?|\n")).alias("number", "line_text"),
    )
    text_without_bom = F.regexp_replace("line_text", "^\ufeff", "")
    return lines.select(
        F.xxhash64("file_name", "number").alias("line_id"),
        "file_name",
        text_without_bom.alias("line_text"),
    )


def parse_entry_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed entry columns and a `verdict`, skipping headers and empty lines.

    `verdict` is the first matching validation status: 'field_count', 'bad_value', 'missing_value'
    or 'ok'. The entry columns are only valid on 'ok' lines.
    """
    field_exprs = [
        _field_text(index).alias(name) for index, name in enumerate(ENTRY_COLUMNS)
    ]
    # A generator evaluates each field once; a projection would be inlined into later predicates.
    raw_fields = (
        lines.filter(
            (F.col("line_text") != "") & ~F.col("line_text").startswith(HEADER_START)
        )
        .withColumn("fields", F.split("line_text", ","))
        .select(
            "*",
            F.inline(
                F.array(F.struct(*field_exprs, F.size("fields").alias("field_count")))
            ),
        )
    )
    column_types = SCHEMAS["src_timesheet_entries"]
    is_well_formed = reduce(
        and_, (_is_well_formed(name, column_types[name]) for name in ENTRY_COLUMNS)
    )
    has_required_fields = reduce(
        and_, (F.col(name).isNotNull() for name in REQUIRED_FIELDS)
    )
    validation_status = (
        F.when(F.col("field_count") != len(ENTRY_COLUMNS), "field_count")
        .when(~is_well_formed, "bad_value")
        .when(~has_required_fields, "missing_value")
        .otherwise("ok")
    )
    typed_cols = [
        F.col(name).try_cast(column_types[name]).alias(name) for name in ENTRY_COLUMNS
    ]
    return raw_fields.select(
        *lines.columns, validation_status.alias("verdict"), *typed_cols
    )


def _field_text(index: int) -> Column:
    """Extract a field, stripping surrounding spaces and one pair of quotes; null if empty."""
    trimmed = f"trim(get(fields, {index}))"
    unquoted = f"""if({trimmed} LIKE '"%"', substr({trimmed}, 2, length({trimmed}) - 2), {trimmed})"""
    return F.expr(f"nullif({unquoted}, '')")


def _is_well_formed(col_name: str, data_type: str) -> Column:
    raw_value = F.col(col_name)
    matches_pattern = raw_value.rlike(rf"\A{FIELD_PATTERNS[data_type]}\z")
    return raw_value.isNull() | (
        matches_pattern & raw_value.try_cast(data_type).isNotNull()
    )

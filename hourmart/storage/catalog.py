"""Persistent catalog views that let other sessions and tools query published tables by name."""

from collections import defaultdict

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hourmart.storage.files import Folder, escape_pattern

# The placeholder Spark uses for null values in partition folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_or_alter_view(
    spark: SparkSession, view: str, schema: StructType, root: str, folders: list[str]
) -> None:
    """Create or alter the view `<database>.<name>` over the Parquet `folders` under `root`.

    Each folder is a load or a partition of a load. An existing view is altered, never dropped, so
    readers always see either the old or the new data.
    """
    predicates_by_load = defaultdict(list)
    for load, _, partition in (folder.partition("/") for folder in folders):
        predicates_by_load[load].append(_partition_predicate(partition))
    columns = ", ".join(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    base_uri = escape_pattern(Folder(spark, root).uri()).replace("`", "``")
    scans = [
        f"SELECT {columns} FROM parquet.`{base_uri}/{load}` WHERE {' OR '.join(predicates)}"
        for load, predicates in predicates_by_load.items()
    ]
    null_columns = ", ".join(f"NULL AS {name}" for name in schema.names)
    query = (
        " UNION ALL ".join(scans)
        or f"SELECT {columns} FROM (SELECT {null_columns}) WHERE false"
    )

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.rpartition('.')[0]}")
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )


def _partition_predicate(partition: str) -> str:
    if not partition:
        return "true"
    column, _, value = partition.partition("=")
    return (
        f"{column} IS NULL"
        if value == NULL_PARTITION
        else f"string({column}) = '{value}'"
    )

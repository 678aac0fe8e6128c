"""Exactly-once ingestion that routes each entry to a landing table based on its status."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourmart.operators.complete_fact import has_missing_key
from hourmart.session import run_concurrently
from hourmart.storage.tables import Warehouse
from hourmart.streaming.runner import Sink, append_by_id

LANDING_TABLES = {
    "staged": "entries_staged",
    "pending": "entries_pending",
    "quarantine": "entries_quarantine",
}


def land_entries(entries: DataFrame, sink: Sink) -> StreamingQuery:
    """Route entries to 'pending' if unapproved, 'quarantine' if missing a key, else 'staged'."""
    destination = (
        F.when(F.expr("is_approved IS NOT TRUE"), "pending")
        .when(has_missing_key(), "quarantine")
        .otherwise("staged")
    )

    def write_batch(batch: DataFrame, run_id: str) -> int:
        # This also populates the batch's cache, which the three appends would otherwise race to do.
        row_counts = dict(batch.groupBy(destination).count().collect())

        def append_to_destination(name: str) -> None:
            table = sink.warehouse.table(LANDING_TABLES[name])
            append_by_id(
                table,
                batch.filter(destination == name),
                run_id,
                row_counts.get(name, 0),
            )

        run_concurrently(batch.sparkSession, append_to_destination, LANDING_TABLES)
        return sum(row_counts.values())

    return sink.start_distinct("land_entries", entries, write_batch)


def landed_entries(warehouse: Warehouse) -> DataFrame:
    """Union the three landing tables, adding a `destination` column."""
    tables = (
        warehouse.read(table).withColumn("destination", F.lit(destination))
        for destination, table in LANDING_TABLES.items()
    )
    return reduce(DataFrame.union, tables)

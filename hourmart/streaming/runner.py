"""Run streaming queries that write micro-batches to published tables."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hourmart.operators.id_ranges import near_ids
from hourmart.operators.joins import deduplicate_entries, hint_shuffle_join
from hourmart.storage.scratch import cached
from hourmart.storage.tables import Table, Warehouse, empty_frame

BatchWriter = Callable[[DataFrame, str], int | None]

# Target number of rows that one task sorts and writes to one file, regardless of compression.
ROWS_PER_FILE = 500_000


def append_by_id(
    table: Table, df: DataFrame, run_id: str, row_count: int | None = None
) -> None:
    """Idempotently append a batch, sorted by `entry_id` so that lookups can skip most files.

    The rows are counted to size the files, unless `row_count` is given.
    """

    def cluster_by_id(entries: DataFrame, num_rows: int | None = None) -> DataFrame:
        num_rows = entries.count() if num_rows is None else num_rows
        num_files = max(math.ceil(num_rows / ROWS_PER_FILE), 1)
        return entries.repartitionByRange(num_files, "entry_id").sortWithinPartitions(
            "entry_id"
        )

    if table.last_run_id() != run_id:
        table.append(cluster_by_id(df, row_count), run_id)
    table.merge_loads(cluster_by_id)


@dataclass(frozen=True)
class Sink:
    """A stream's trigger interval and the warehouse that holds its tables and checkpoint.

    Without an `interval` such as '1 minute', the stream processes the available files and stops.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        store: BatchWriter,
        preprocess: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> StreamingQuery:
        """Start or resume the stream `name`, calling `store(batch, run_id)` for every batch.

        After a restart the last batch may be replayed with the same run ID, so `store` must be
        idempotent. `preprocess` reduces each batch before it is cached and passed to `store`.
        """
        spark = self.warehouse.spark

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The stream's own session runs without AQE, and therefore without skew handling.
            # A union that starts from the caller's session rebinds the batch to that session.
            rebound_batch = empty_frame(spark, batch.schema).union(batch)
            with cached(preprocess(rebound_batch)) as cached_batch:
                store(cached_batch, f"{name}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.queryName(f"{name} into {self.warehouse.root}")
            .option("checkpointLocation", f"{self.warehouse.root}/checkpoints/{name}")
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def start_distinct(
        self, name: str, entries: DataFrame, store: BatchWriter
    ) -> StreamingQuery:
        """Like `start`, but deduplicate so that `store` receives each entry only on first arrival.

        Duplicates are reduced before the shuffle. Seen IDs are kept in a table, from which each
        batch reads only the relevant ID ranges, so no state accumulates on the executors.

        `store` may return the batch's row count to avoid an extra pass when writing the IDs.
        """
        seen_ids_table = self.warehouse.table(f"{name}_seen_ids")

        def deduplicate_batch(batch: DataFrame) -> DataFrame:
            if not seen_ids_table.exists():
                return deduplicate_entries(batch)
            # Cache the IDs, since each pass over a batch reads all columns from its files.
            with cached(batch.select("entry_id")) as batch_ids:
                seen_ids = seen_ids_table.read().filter(near_ids(batch_ids))
                # Seen IDs are shuffled to the batch's tasks and may far outnumber its entries.
                deduplicated = deduplicate_entries(
                    batch, sized_for=seen_ids.union(batch_ids)
                )
            return deduplicated.join(
                hint_shuffle_join(seen_ids), "entry_id", "left_anti"
            )

        def write_batch_and_ids(batch: DataFrame, run_id: str) -> None:
            # Commit the IDs last, so a partially written batch is retried with the same entries.
            if seen_ids_table.last_run_id() != run_id:
                row_count = store(batch, run_id)
                append_by_id(
                    seen_ids_table, batch.select("entry_id"), run_id, row_count
                )

        return self.start(name, entries, write_batch_and_ids, deduplicate_batch)

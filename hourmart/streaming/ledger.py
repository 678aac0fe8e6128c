"""Incremental totals whose update cost scales with the batch size rather than the table size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.storage.tables import Table


@dataclass(frozen=True)
class Ledger:
    """A table of deltas that are summed by `keys`. `measures` maps column names to data types."""

    table: Table
    keys: Sequence[str]
    measures: Mapping[str, str]
    partition_by: str | None = None

    def add(self, deltas: DataFrame, run_id: str) -> None:
        """Append a batch's deltas unless already committed, and periodically compact the loads."""
        if self.table.last_run_id() != run_id:
            df = deltas.select(*self.keys, *self.measures)
            typed_measures = {
                name: F.col(name).cast(dtype) for name, dtype in self.measures.items()
            }
            self.table.append(df.withColumns(typed_measures), run_id, self.partition_by)
        self.table.merge_loads(self.add_up)

    def read(self) -> DataFrame:
        return self.add_up(self.table.read())

    def add_up(self, df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).cast(dtype).alias(name) for name, dtype in self.measures.items()
        )
        return df.groupBy(*self.keys).agg(*sum_exprs)

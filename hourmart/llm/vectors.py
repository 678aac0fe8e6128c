"""Shared helpers for embedding operators: validation, deduplication and exact cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.llm.tasks import list_array_to_matrix
from hourmart.operators.joins import filter_not_null

COMPONENTS_PER_CHUNK = 1 << 17


def deduplicate_embeddings(embeddings: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `vec_id` with `embedding` and `columns`. Invalid embeddings become null.

    An embedding is invalid if it is empty, all zeros, or has a null or non-finite component. For
    duplicate ids, the row with the greatest valid embedding is kept. Null ids are dropped.
    """
    is_valid = F.expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    row = F.struct(F.when(is_valid, F.col("embedding")).alias("embedding"), *columns)
    by_id = filter_not_null(embeddings, "vec_id").groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.max(row).alias("row")).select("vec_id", "row.*")


class Vectors:
    """A batch of valid vectors of the same dimension, in double precision."""

    def __init__(self, embeddings: pa.Array | pa.ChunkedArray):
        values = list_array_to_matrix(embeddings).astype(np.float64)
        # Scaling by a power of two preserves cosine similarity and avoids overflow when squaring.
        _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True, initial=0))
        self._values = np.ldexp(values, -exponents)
        self._norms = np.sqrt((self._values**2).sum(axis=1))
        self.units = self._values / self._norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: "Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of each pair `(rows[i], other_rows[i])`.

        Unlike a matrix product, this gives exactly the same result for identical pairs.
        """
        dots = np.empty(len(rows))
        step = COMPONENTS_PER_CHUNK // self.units.shape[1] + 1
        for chunk in (
            slice(start, start + step) for start in range(0, len(rows), step)
        ):
            dots[chunk] = (
                self._values[rows[chunk]] * other._values[other_rows[chunk]]
            ).sum(axis=1)
        return dots / (self._norms[rows] * other._norms[other_rows])

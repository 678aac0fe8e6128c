"""Bounded-size sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(id_col: str) -> Column:
    """Aggregate a column's non-null integers into a HyperLogLog sketch."""
    return F.hll_sketch_agg(id_col, HLL_LG_CONFIG_K)


def as_sketchable(column: str) -> Column:
    """Hash non-null values to integers, since sketches support few types and skip empty strings."""
    return F.expr(f"nvl2({column}, xxhash64({column}), NULL) AS {column}")

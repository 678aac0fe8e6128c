"""Ranking, running aggregates and order statistics for groups that may be too large for one task.

A window function processes each group in a single task. These operators split a group into
consecutive blocks, process each block separately, and combine only one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hourmart.functions.measures import zero_if_null
from hourmart.operators.joins import join_summary, salted_join
from hourmart.storage.scratch import materialize

# Histogram resolution for order statistics: values within about 3% of each other share a block.
BLOCKS_PER_LOG_UNIT = 32

# Number of hash buckets per group in the first pass of a top-N query with a large N.
TOP_N_BUCKETS = 1024


def top_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, ranked from 1 in `place`. `order` must be total."""

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn("place", row_number).filter(
            F.col("place") <= limit
        )

    # Up to this threshold, Spark already applies the limit within each task before the shuffle.
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(
            df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(TOP_N_BUCKETS))
        )
    return take_top_n(df, *keys)


def rank_and_accumulate(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], amount: str
) -> DataFrame:
    """Add a 1-based rank (`place`) and the `running_total` and `group_total` of `amount` per group.

    `order` must be total. Blocks are range partitions, so they are balanced for any distribution.
    """
    # Range boundaries are sampled, so materialize the blocks to keep both reads consistent.
    blocks = materialize(
        df.repartitionByRange(*keys, *order).withColumn("block", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    preceding_blocks = _preceding_rows_frame(group_window.orderBy("block"))
    offsets = (
        blocks.groupBy(*keys, "block")
        .agg(F.count("*").alias("size"), F.sum(amount).alias("total"))
        .select(
            *keys,
            "block",
            zero_if_null(F.sum("size").over(preceding_blocks)).alias("rows_before"),
            zero_if_null(F.sum("total").over(preceding_blocks)).alias("total_before"),
            F.sum("total").over(group_window).alias("group_total"),
        )
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(*order)
    return join_summary(blocks, offsets, [*keys, "block"], match_nulls=True).select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(block_window)).alias("place"),
        (F.col("total_before") + F.sum(amount).over(block_window)).alias(
            "running_total"
        ),
        "group_total",
    )


def add_preceding_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column `name` with the maximum `value` over the preceding rows in each group.

    The first column of `order` defines the blocks, so it should be coarse, such as a date.
    """
    return _add_running_aggregate(
        df, keys, order, value, name, F.asc, F.max, F.greatest
    )


def add_following_min(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column `name` with the minimum `value` over the following rows in each group.

    Blocks are defined as in `add_preceding_max`.
    """
    return _add_running_aggregate(df, keys, order, value, name, F.desc, F.min, F.least)


def count_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Count the occurrences of each `value` per group, as `copies`."""
    return df.groupBy(*keys, value).agg(F.count("*").alias("copies"))


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics per group for a non-null numeric column weighted by `copies`.

    `positions` maps each output column to a function from the group size to a 1-based position in
    ascending order. A log-scale histogram locates the block containing each position, and only the
    distinct values in those blocks are sorted. The input is read twice, so it should be
    materialized.
    """
    number = F.col(value).cast("double")
    block = F.floor(F.signum(number) * F.log1p(F.abs(number)) * BLOCKS_PER_LOG_UNIT)
    counts = df.withColumn("block", block)

    def in_range(
        position_fn: Callable[[Column], Column], end: Column, size_col: str
    ) -> Column:
        position = position_fn(F.col("group_size"))
        return (end - F.col(size_col) < position) & (position <= end)

    group_window = Window.partitionBy(*keys)
    histogram = (
        counts.groupBy(*keys, "block")
        .agg(F.sum("copies").alias("block_size"))
        .withColumns(
            {
                "block_end": F.sum("block_size").over(group_window.orderBy("block")),
                "group_size": F.sum("block_size").over(group_window),
            }
        )
    )
    block_matches = [
        in_range(fn, F.col("block_end"), "block_size") for fn in positions.values()
    ]
    target_blocks = materialize(
        histogram.filter(F.array_contains(F.array(*block_matches), True))
    )

    block_window = Window.partitionBy(*keys, "block").orderBy(value)
    cumulative_count = (
        F.col("block_end") - F.col("block_size") + F.sum("copies").over(block_window)
    )
    aggregates = [
        F.max(F.when(in_range(fn, F.col("last_copy"), "copies"), F.col(value))).alias(
            name
        )
        for name, fn in positions.items()
    ]
    return (
        salted_join(counts, target_blocks, [*keys, "block"], match_nulls=True)
        .groupBy(*target_blocks.columns, value)
        .agg(F.sum("copies").alias("copies"))
        .withColumn("last_copy", cumulative_count)
        .groupBy(*keys)
        .agg(*aggregates)
    )


def _add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    direction: Callable[[str], Column],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block, *sort_cols = order
    group_window = _preceding_rows_frame(
        Window.partitionBy(*keys).orderBy(direction(block))
    )
    block_window = _preceding_rows_frame(
        Window.partitionBy(*keys, block).orderBy(*map(direction, sort_cols))
    )
    block_summary = (
        df.groupBy(*keys, block)
        .agg(aggregate(value).alias("carried"))
        .withColumn("carried", aggregate("carried").over(group_window))
    )
    return join_summary(df, block_summary, [*keys, block], match_nulls=True).select(
        *df.columns,
        combine(F.col("carried"), aggregate(value).over(block_window)).alias(name),
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

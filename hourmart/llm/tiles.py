"""Tiling that splits pairwise comparisons within groups of any size into tasks of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_to_block(num_blocks: Column, *keys: Column | str) -> Column:
    """Hash `keys` to distribute rows uniformly and deterministically over `num_blocks` blocks."""
    return F.pmod(F.xxhash64(*keys), num_blocks)


def replicate_to_tiles(df: DataFrame, block: Column, partners: Column) -> DataFrame:
    """Replicate each row to every `tile` pairing its `block` with a block in `[0, partners)`.

    A tile is the sorted array of its two block ids, so any two rows share at most one tile made up
    of exactly their two blocks.
    """
    return (
        df.withColumn("block", block)
        .withColumn("tile", F.explode(F.sequence(F.lit(0), partners - 1)))
        .withColumn("tile", F.sort_array(F.array("block", "tile")))
    )

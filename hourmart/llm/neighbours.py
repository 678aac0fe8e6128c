"""Cosine nearest neighbour search using one vantage-point tree per shard.

Vectors are sharded by id, so shards are balanced regardless of the vector distribution. Each query
block searches every shard, and Spark merges the per-shard top-k results. Nothing is broadcast.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmart.llm.tasks import map_groups
from hourmart.llm.tiles import hash_to_block
from hourmart.llm.vantage_tree import VantagePointTree
from hourmart.llm.vectors import Vectors, deduplicate_embeddings
from hourmart.operators.joins import filter_not_null
from hourmart.storage.scratch import materialize


@dataclass(frozen=True)
class TreeSearchConfig:
    """Settings for vantage-point tree search.

    A `relaxation` of 1 gives exact search; higher values prune more branches at some cost in recall.
    Each task holds one shard of about `shard_vectors` vectors and one block of about
    `block_queries` queries.
    """

    relaxation: float = 2.0
    shard_vectors: int = 8192
    block_queries: int = 8192
    leaf_size: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.relaxation, self.shard_vectors, self.block_queries, self.leaf_size)
            < 1
        ):
            raise ValueError("The relaxation and all sizes must be at least 1")


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: TreeSearchConfig = TreeSearchConfig(),
) -> DataFrame:
    """Return each query's `k` nearest neighbours as `query_id`, `rank`, `vec_id` and exact `score`.

    Both inputs need `vec_id` and `embedding`; see `deduplicate_embeddings` for how duplicate ids and
    invalid vectors are handled. Results exclude the query's own id and vectors of a different
    dimension. A query gets fewer than `k` rows if there are too few candidates. Ties are broken by
    ascending id.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index_vectors, query_vectors = (
        materialize(filter_not_null(deduplicate_embeddings(df), "embedding"))
        for df in (embeddings, queries)
    )
    num_shards = max(math.ceil(index_vectors.count() / settings.shard_vectors), 1)
    num_blocks = max(math.ceil(query_vectors.count() / settings.block_queries), 1)
    tiles = _partition_and_replicate(
        index_vectors, "shard", num_shards, "block", num_blocks
    ).unionByName(
        _partition_and_replicate(
            query_vectors, "block", num_blocks, "shard", num_shards
        )
    )
    candidates = map_groups(
        tiles.withColumn("dims", F.size("embedding")),
        ["shard", "block", "dims"],
        partial(_search_shard, k=k, settings=settings),
        "query_id long, vec_id long, score double",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _partition_and_replicate(
    df: DataFrame, side: str, num_partitions: int, other_side: str, num_replicas: int
) -> DataFrame:
    """Hash-partition `df` by id and replicate each partition to every partition of the other side."""
    return df.withColumns(
        {"side": F.lit(side), side: hash_to_block(F.lit(num_partitions), "vec_id")}
    ).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))).alias(other_side)
    )


def _search_shard(tile: pa.Table, k: int, settings: TreeSearchConfig) -> pa.Table:
    tile = tile.sort_by("vec_id")
    shard, queries = (
        tile.filter(pc.equal(tile["side"], side)) for side in ("shard", "block")
    )
    query_ids = queries["vec_id"].to_numpy()
    if not len(shard) or not len(queries):
        return pa.table(
            {"query_id": query_ids[:0], "vec_id": query_ids[:0], "score": np.zeros(0)}
        )
    tree = VantagePointTree(
        shard["vec_id"].to_numpy(), Vectors(shard["embedding"]), settings.leaf_size
    )
    # Fetch k + 1 neighbours because the results may include the query itself.
    ids, scores, _ = tree.search(
        Vectors(queries["embedding"]), k + 1, settings.relaxation
    )
    match_indices = np.nonzero(np.isfinite(scores) & (ids != query_ids[:, None]))
    return pa.table(
        {
            "query_id": query_ids[match_indices[0]],
            "vec_id": ids[match_indices],
            "score": scores[match_indices],
        }
    )

"""Near-duplicate embedding detection: prune pairs by binary codes, then verify by exact cosine.

Identical vectors are deduplicated first. The rest are compared in tiles, each a pair of bounded
blocks. A tile emits only each vector's link count and one edge to its component, never all pairs.
To keep the tile count from growing quadratically with a label's size, its vectors are bucketed by
random-hyperplane LSH, with enough independent hash tables that a similar pair shares a bucket
(`cell`) in one of them with high probability. Each label uses the hyperplane count that minimizes
vector replication, which is zero for small labels.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmart.llm.binary_codes import (
    encode,
    estimate_cosines,
    compute_estimate_lower_bounds,
    rotate,
)
from hourmart.llm.components import merge_labels, find_connected_components
from hourmart.llm.tasks import (
    Batches,
    list_array_to_matrix,
    map_batches,
    map_groups,
    matrix_to_list_array,
)
from hourmart.llm.tiles import hash_to_block, replicate_to_tiles
from hourmart.llm.vectors import Vectors, deduplicate_embeddings
from hourmart.operators.joins import filter_not_null, join_summary
from hourmart.storage.scratch import materialize

VECTOR_SPACE_KEYS = ["label", "dims"]
LSH_BUCKET_KEYS = [*VECTOR_SPACE_KEYS, "table", "cell"]
MAX_HYPERPLANES = 32
CODES_PER_CHUNK = 256


@dataclass(frozen=True)
class CosineSimilarityConfig:
    """Settings for linking vectors whose cosine similarity is at least `threshold`.

    `miss` bounds the false negative probability for a pair at the threshold, separately for binary
    code pruning and LSH bucketing. Each task compares two blocks of about `block_vectors` vectors.
    """

    threshold: float = 0.93
    miss: float = 1e-7
    block_vectors: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.block_vectors < 1 or not (
            0 <= self.threshold <= 1 and 0 < self.miss < 1
        ):
            raise ValueError(
                "Blocks must be positive, and the threshold and miss within 0 to 1"
            )

    def tables(self, num_hyperplanes: int) -> int:
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** num_hyperplanes
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss) / math.log1p(-collision_prob))
        )


def group_similar_embeddings(
    embeddings: DataFrame, settings: CosineSimilarityConfig = CosineSimilarityConfig()
) -> DataFrame:
    """Return each `vec_id` with its near-duplicate count, `n_links`, and its `component_id`.

    `component_id` is the smallest id in the connected component. Only vectors with the same
    dimensionality and the same non-null `label` are compared. See `deduplicate_embeddings` for the
    handling of duplicate ids and of vectors that never match. Other columns are ignored.
    """
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(salt), "label", "embedding") for salt in (0, 1))
    )
    vectors = deduplicate_embeddings(embeddings, "label")
    is_comparable = F.col("label").isNotNull() & F.col("embedding").isNotNull()
    vectors = materialize(
        vectors.withColumn("fingerprint", F.when(is_comparable, fingerprint))
    )
    encoded = materialize(_encode_distinct_vectors(vectors, settings))
    edges = materialize(_find_similarity_edges(encoded, settings))

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = find_connected_components(edges.filter("node != neighbour"))
    nodes = encoded.select("fingerprint", "node", "copies")
    node_summary = nodes.join(link_counts, "node", "left").join(
        components, "node", "left"
    )
    return join_summary(vectors, node_summary, ["fingerprint"], "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
    )


def _encode_distinct_vectors(
    vectors: DataFrame, settings: CosineSimilarityConfig
) -> DataFrame:
    """Return one `node` per distinct vector, with its `copies`, `code`, `factor` and `cells`."""
    distinct_vectors = materialize(
        filter_not_null(vectors, "fingerprint")
        .groupBy("fingerprint", "label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("dims", F.size("embedding"))
    )
    lsh_params = distinct_vectors.groupBy(*VECTOR_SPACE_KEYS).agg(
        _choose_hyperplane_count(F.count("*"), settings).alias("hyperplanes")
    )
    joined = join_summary(distinct_vectors, lsh_params, VECTOR_SPACE_KEYS)
    schema = (
        f"{joined.schema.toDDL()}, code array<byte>, factor float, cells array<long>"
    )
    return map_batches(joined, partial(_add_codes, settings=settings), schema)


def _choose_hyperplane_count(
    num_vectors: Column, settings: CosineSimilarityConfig
) -> Column:
    def estimate_cost(num_hyperplanes: int) -> Column:
        blocks_per_bucket = F.ceil(
            num_vectors / (settings.block_vectors * 2.0**num_hyperplanes)
        )
        replication = blocks_per_bucket * float(settings.tables(num_hyperplanes))
        return F.struct(
            replication.alias("copies"), F.lit(num_hyperplanes).alias("hyperplanes")
        )

    return F.least(*map(estimate_cost, range(0, MAX_HYPERPLANES + 1, 2)))["hyperplanes"]


def _add_codes(batches: Batches, settings: CosineSimilarityConfig) -> Batches:
    for batch in batches:
        shapes = np.column_stack([batch["dims"], batch["hyperplanes"]])
        for dims, num_hyperplanes in np.unique(shapes, axis=0).tolist():
            sub_batch = batch.filter((shapes == (dims, num_hyperplanes)).all(axis=1))
            unit_vectors = Vectors(sub_batch["embedding"]).units
            codes, factors = encode(rotate(unit_vectors, settings.seed))
            rng = np.random.default_rng([settings.seed, num_hyperplanes])
            bit_weights = 2 ** np.arange(num_hyperplanes)
            buckets = [
                (unit_vectors @ rng.standard_normal((dims, num_hyperplanes)) > 0)
                @ bit_weights
                for _ in range(settings.tables(num_hyperplanes))
            ]
            yield (
                sub_batch.append_column(
                    "code", matrix_to_list_array(codes.view(np.int8))
                )
                .append_column("factor", pa.array(factors, pa.float32()))
                .append_column("cells", matrix_to_list_array(np.column_stack(buckets)))
            )


def _find_similarity_edges(
    encoded: DataFrame, settings: CosineSimilarityConfig
) -> DataFrame:
    bucketed = encoded.select("*", F.posexplode("cells").alias("table", "cell"))
    bucket_sizes = bucketed.groupBy(*LSH_BUCKET_KEYS).count().filter("count > 1")
    num_blocks = F.ceil(F.col("count") / settings.block_vectors)
    members = bucketed.withColumn("earlier_cells", F.slice("cells", 1, F.col("table")))
    tiles = replicate_to_tiles(
        join_summary(members, bucket_sizes, LSH_BUCKET_KEYS),
        hash_to_block(num_blocks, "node"),
        num_blocks,
    )
    return map_groups(
        tiles.drop("fingerprint", "hyperplanes", "cells", "count"),
        [*LSH_BUCKET_KEYS, "tile"],
        partial(_compare_tile, settings=settings),
        "node long, neighbour long, links long",
    )


def _compare_tile(tile: pa.Table, settings: CosineSimilarityConfig) -> pa.Table:
    """Compare the tile's blocks and return each matched vector's link count and local root."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    left_block, right_block = tile["tile"][0].as_py()
    blocks, nodes, copies, factors = (
        tile[name].to_numpy() for name in ("block", "node", "copies", "factor")
    )
    codes = list_array_to_matrix(tile["code"]).view(np.uint8)
    earlier_buckets = list_array_to_matrix(tile["earlier_cells"])
    vectors = Vectors(tile["embedding"])
    rotated = rotate(vectors.units, settings.seed)
    lower_bounds = compute_estimate_lower_bounds(
        factors, rotated.shape[1], settings.threshold, settings.miss
    )

    link_counts = np.zeros(len(tile), np.int64)
    labels = np.arange(len(tile))
    left_end, right_start = np.searchsorted(blocks, [left_block + 1, right_block])
    for start in range(0, left_end, CODES_PER_CHUNK):
        chunk = slice(start, min(start + CODES_PER_CHUNK, left_end))
        right_offset = max(start, right_start)
        estimates = estimate_cosines(
            codes[chunk], factors[chunk], rotated[right_offset:]
        )
        left, right = (
            np.argwhere(estimates >= lower_bounds[chunk, None]) + (start, right_offset)
        ).T
        left, right = left[left < right], right[left < right]
        # Count each pair only in the first hash table where it shares a bucket.
        for buckets in earlier_buckets.T:
            is_new = buckets[left] != buckets[right]
            left, right = left[is_new], right[is_new]
        is_match = vectors.cosines(left, vectors, right) >= settings.threshold
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        labels = merge_labels(labels, left, right)
    summary = pa.table(
        {"node": nodes, "neighbour": nodes[labels], "links": link_counts}
    )
    return summary.filter(pc.greater(summary["links"], 0))

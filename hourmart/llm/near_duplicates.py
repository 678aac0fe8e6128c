"""Detect near-duplicates using circulant MinHash, LSH banding and exact Jaccard verification.

No table of candidate pairs is built. Documents with identical shingle sets are deduplicated first.
Buckets with the same minimum id are merged into a candidate group, whose sets are compared within
a task that emits only spanning edges for each component. Groups too large for one task are handled
in two steps:

1. Hash-partition the group into blocks twice, with different salts. This connects large clusters
   of near-duplicates in linear time.
2. Compare the remaining components block against block, skipping pairs within the largest component
   and documents that provably cannot match, such as those that only share a passage.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hourmart.llm.components import EDGE_SCHEMA, merge_labels, find_connected_components
from hourmart.llm.lookups import materialize_lookup
from hourmart.llm.shingles import (
    hash_bands,
    compute_minhash_signatures,
    shingle_sets,
    find_similar_pairs,
)
from hourmart.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    matrix_to_list_array,
    iter_text_batches,
    make_text_udf,
)
from hourmart.llm.tiles import hash_to_block, replicate_to_tiles
from hourmart.operators.joins import filter_not_null, join_summary
from hourmart.storage.scratch import materialize

SKETCH_SCHEMA = "doc_id long, n_bytes long, n_shingles long, fingerprint binary, buckets array<long>"


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for near-duplicate detection.

    Documents match if their `words`-word shingle sets have a Jaccard similarity of at least
    `threshold`. The band count is chosen so the false negative rate at the threshold is at most
    `miss`. A block holds about `block_documents` documents, or fewer if their combined text exceeds
    `block_bytes`.
    """

    words: int = 5
    threshold: float = 0.8
    rows_per_band: int = 5
    miss: float = 1e-6
    block_documents: int = 512
    block_bytes: int = 6 << 20

    def __post_init__(self) -> None:
        sizes = self.words, self.rows_per_band, self.block_documents, self.block_bytes
        if min(sizes) < 1 or not (0 < self.threshold <= 1 and 0 < self.miss < 1):
            raise ValueError(
                "Sizes must be positive, and the threshold and miss be probabilities"
            )

    @property
    def bands(self) -> int:
        band_miss_rate = max(1 - self.threshold**self.rows_per_band, self.miss)
        return math.ceil(math.log(self.miss) / math.log(band_miss_rate))


def group_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return `n_shingles`, `n_rows` and `component_id` (the minimum connected id) per `doc_id`.

    Texts that are null or have no words never match. Rows with the same id are treated as one
    document, with the edges of all its texts and the largest shingle count. Rows with a null id are
    dropped, and columns other than `doc_id` and `text` are ignored.
    """
    texts = filter_not_null(
        documents.select(F.col("doc_id").cast("long"), "text"), "doc_id"
    )
    sketches = materialize(
        map_batches(texts, partial(_compute_sketches, settings=settings), SKETCH_SCHEMA)
    )
    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("node"), F.max("n_bytes").alias("n_bytes"))
    )
    exact_matches = join_summary(
        sketches, representatives.select("fingerprint", "node"), ["fingerprint"]
    )
    exact_edges = exact_matches.filter("doc_id != node").selectExpr(
        "node", "doc_id AS neighbour"
    )

    members = _find_candidate_groups(representatives, settings)
    candidates = _join_candidate_texts(texts, members)
    edges = materialize(
        exact_edges.union(_find_edges_within_blocks(candidates, settings))
    )
    components = find_connected_components(edges)
    unresolved = _filter_unresolved_groups(
        _with_component_labels(members.filter("blocks > 1"), components)
    )
    if not unresolved.isEmpty():
        cross_block_edges = materialize(
            _find_edges_across_blocks(unresolved, candidates.drop("places"), settings)
        )
        components = find_connected_components(cross_block_edges.union(components))

    doc_stats = sketches.groupBy(F.col("doc_id").alias("node")).agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    )
    column_mapping = {"node": "doc_id", "component": "component_id"}
    return _with_component_labels(doc_stats, components).withColumnsRenamed(
        column_mapping
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each `group_near_duplicates` component.

    If several rows share that id, one with the maximum text is kept. All null-id rows are kept.
    """
    duplicate_ids = materialize_lookup(
        group_near_duplicates(documents, settings)
        .filter("doc_id != component_id OR n_rows > 1")
        .selectExpr("doc_id AS surplus_id", "doc_id = component_id AS is_repeated")
    )
    rows = documents.select(F.struct("*").alias("row"))
    join_condition = F.col("row.doc_id") == F.col("surplus_id")
    deduped = rows.join(duplicate_ids, join_condition, "left_anti")
    repeated_ids = duplicate_ids.filter("is_repeated")
    if not repeated_ids.isEmpty():
        grouped_by_id = rows.join(repeated_ids, join_condition, "left_semi").groupBy(
            "row.doc_id"
        )
        representatives = grouped_by_id.agg(
            F.max_by("row", F.struct("row.text")).alias("row")
        )
        deduped = deduped.union(representatives.select("row"))
    return deduped.select("row.*")


def _compute_sketches(batches: Batches, settings: MinHashConfig) -> Batches:
    for batch in iter_text_batches(batches):
        sets = shingle_sets(batch["text"], settings.words)
        signatures = compute_minhash_signatures(
            sets, settings.bands * settings.rows_per_band
        )
        shingles, bounds = sets.flatten().to_numpy(), pairwise(sets.offsets.to_pylist())
        fingerprints = [xxh3_128_digest(shingles[start:end]) for start, end in bounds]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_shingles": sets.value_lengths().cast(pa.int64()),
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "buckets": matrix_to_list_array(
                    hash_bands(signatures, settings.rows_per_band)
                ),
            }
        )


def _find_candidate_groups(
    representatives: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Return each `node` that shares an LSH bucket, with the bucket's minimum id as its `pivot`.

    `load` is the fraction of a block the node occupies, and `blocks` is its group's block count.
    """
    byte_load = F.least(F.col("n_bytes") / settings.block_bytes, F.lit(1.0))
    load = F.greatest(byte_load, F.lit(1 / settings.block_documents)).alias("load")
    node_buckets = representatives.select("node", F.explode("buckets").alias("bucket"))
    pivots = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
        .filter("pivot != last")
    )
    loads = (
        representatives.select("node", load)
        .groupBy("node")
        .agg(F.sum("load").alias("load"))
    )
    members = (
        join_summary(node_buckets, pivots, ["bucket"])
        .select("pivot", "node")
        .distinct()
    )
    members = materialize(members.join(loads, "node"))
    block_counts = members.groupBy("pivot").agg(F.ceil(F.sum("load")).alias("blocks"))
    return materialize(join_summary(members, block_counts, ["pivot"]))


def _join_candidate_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Join each candidate's `text` to its group memberships (`places`).

    Text is stored instead of the shingle set because it is about half the size.
    """
    memberships = members.groupBy("node").agg(
        F.expr("collect_list(struct(pivot, blocks)) AS places")
    )
    lookup = materialize_lookup(memberships, weight="size(places)")
    return materialize(
        texts.withColumnRenamed("doc_id", "node").join(lookup, "node").distinct()
    )


def _find_edges_within_blocks(
    candidates: DataFrame, settings: MinHashConfig
) -> DataFrame:
    partitioned = (
        candidates.select("node", "text", F.inline("places"))
        .withColumn("deal", F.explode(F.expr("sequence(1, least(blocks, 2))")))
        .withColumn("block", hash_to_block(F.col("blocks"), "pivot", "deal", "node"))
    )
    return _verify_candidates(partitioned, ["pivot", "deal", "block"], settings)


def _find_edges_across_blocks(
    unresolved: DataFrame, texts: DataFrame, settings: MinHashConfig
) -> DataFrame:
    """Search exhaustively for edges between the components of `unresolved` candidate groups."""
    nodes = unresolved.select("node", "component").distinct()
    texts = materialize(texts.join(materialize_lookup(nodes), "node"))
    members = _filter_unresolved_groups(
        unresolved.join(
            _filter_by_shingle_overlap(texts, settings), "node", "left_semi"
        )
    )
    layouts = (
        members.groupBy("pivot", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("pivot")
        .agg(
            F.max(F.struct("load", "component")).alias("core"),
            F.sum("load").alias("total"),
        )
        .selectExpr(
            "pivot",
            "core.component AS core",
            "ceil(core.load) AS core_blocks",
            "ceil(total - core.load) AS fringe_blocks",
        )
    )
    in_core = F.expr("component = core")
    core_blocks = F.col("core_blocks")
    fringe_blocks = F.col("fringe_blocks")
    tiles = replicate_to_tiles(
        join_summary(members, materialize(layouts), ["pivot"]).join(
            texts, ["node", "component"]
        ),
        block=F.when(
            in_core, fringe_blocks + hash_to_block(core_blocks, "node")
        ).otherwise(hash_to_block(fringe_blocks, "node")),
        partners=F.when(in_core, fringe_blocks).otherwise(fringe_blocks + core_blocks),
    )
    return _verify_candidates(
        tiles.withColumn("node", F.col("component")), ["pivot", "tile"], settings
    )


def _filter_by_shingle_overlap(texts: DataFrame, settings: MinHashConfig) -> DataFrame:
    """Keep the nodes that share enough shingles with other components for a match to be possible."""
    shingle_fn = partial(shingle_sets, width=settings.words)
    shingles = make_text_udf(texts.sparkSession, shingle_fn, "array<long>")("text")
    sets = materialize(texts.select("node", "component", shingles.alias("shingles")))
    node_shingles = sets.selectExpr(
        "*", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(_has_multiple_components())
        .filter("is_mixed")
    )
    return (
        join_summary(node_shingles, shared_shingles, ["shingle"], "left_semi")
        .groupBy("node", "size")
        .count()
        .filter(F.col("count") >= F.floor(F.col("size") * settings.threshold))
    )


def _filter_unresolved_groups(members: DataFrame) -> DataFrame:
    """Keep the members of candidate groups that contain more than one component."""
    unresolved_pivots = (
        members.groupBy("pivot").agg(_has_multiple_components()).filter("is_mixed")
    )
    return materialize(join_summary(members, unresolved_pivots, ["pivot"], "left_semi"))


def _verify_candidates(
    members: DataFrame, keys: list[str], settings: MinHashConfig
) -> DataFrame:
    """Check exact Jaccard similarity within each group and link matches to their representative."""
    threshold = Fraction(settings.threshold).limit_denominator(10**6)

    def find_spanning_edges(group: pa.Table) -> pa.Table:
        sets = shingle_sets(group["text"].combine_chunks(), settings.words)
        node_ids, node_indices = np.unique(
            group["node"].to_numpy(), return_inverse=True
        )
        left, right = find_similar_pairs(sets, threshold)
        roots = node_ids[
            merge_labels(
                np.arange(len(node_ids)), node_indices[left], node_indices[right]
            )
        ]
        return pa.table({"node": node_ids, "neighbour": roots}).filter(
            node_ids != roots
        )

    return map_groups(
        members.select(*keys, "node", "text"), keys, find_spanning_edges, EDGE_SCHEMA
    )


def _with_component_labels(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("is_mixed")

"""Local and distributed connected components for graphs of duplicates."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourmart.llm.tasks import Batches, map_batches
from hourmart.operators.joins import join_summary
from hourmart.storage.scratch import materialize

EDGE_SCHEMA = "node long, neighbour long"
EDGES_PER_BATCH = 500_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of `left[i]` and `right[i]`, labelling each by its smallest index."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


def find_connected_components(
    edges: DataFrame, links_per_pool: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each `node` with the smallest node id in its connected component as `component`.

    `edges` are undirected (`node`, `neighbour`) pairs. Each iteration labels local components
    within bounded batches of edges. A node with several labels keeps one and emits edges from the
    others to it, so the next iteration processes far fewer edges. A high-degree node produces only
    one row per batch. Labels are chosen by a hash that is reseeded in each iteration, so long
    chains also shrink by a constant factor.
    """
    root_mappings = []
    while not root_mappings or not edges.isEmpty():
        seed = F.lit(len(root_mappings))
        endpoints = edges.select(
            F.array("node", "neighbour").alias("ends"),
            F.array(F.xxhash64(seed, "node"), F.xxhash64(seed, "neighbour")).alias(
                "lots"
            ),
        )
        label_batches = partial(_label_local_components, links_per_pool=links_per_pool)
        local_labels = map_batches(
            endpoints, label_batches, "node long, label long, lot long"
        )
        root = F.min_by("label", F.struct("lot", "label")).over(
            Window.partitionBy("node")
        )
        labelled = materialize(
            local_labels.repartition("node")
            .distinct()
            .select("node", "label", root.alias("root"))
        )
        root_mappings.append(labelled.filter("label = root").select("node", "root"))
        edges = labelled.filter("label != root").selectExpr(
            "label AS node", "root AS neighbour"
        )
    node_roots = reduce(_resolve_roots, reversed(root_mappings))
    min_nodes = node_roots.groupBy("root").agg(F.min("node").alias("component"))
    return materialize(
        join_summary(node_roots, min_nodes, ["root"], match_nulls=True).drop("root")
    )


def _resolve_roots(later: DataFrame, earlier: DataFrame) -> DataFrame:
    final_roots = later.selectExpr("node AS root", "root AS final")
    return join_summary(earlier, final_roots, ["root"], "left").selectExpr(
        "node", "coalesce(final, root) AS root"
    )


def _label_local_components(batches: Batches, links_per_pool: int) -> Batches:
    for batch in _rebatch(batches, links_per_pool):
        endpoints, hashes = (
            batch[name].flatten().to_numpy() for name in ("ends", "lots")
        )
        nodes, first_idx, node_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        order = np.argsort(hashes[first_idx], kind="stable")
        nodes = nodes[order]
        hashes = hashes[first_idx][order]
        node_idx = np.argsort(order)[node_idx]
        labels = merge_labels(np.arange(len(nodes)), node_idx[::2], node_idx[1::2])
        yield pa.record_batch(
            {"node": nodes, "label": nodes[labels], "lot": hashes[labels]}
        )


def _rebatch(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Yield batches of at least `size` and fewer than `2 * size` rows; the last may be smaller."""
    buffer = []
    for batch in batches:
        for offset in range(0, len(batch), size):
            buffer.append(batch.slice(offset, size))
            if sum(map(len, buffer)) >= size:
                yield pa.concat_batches(buffer)
                buffer = []
    if buffer:
        yield pa.concat_batches(buffer)

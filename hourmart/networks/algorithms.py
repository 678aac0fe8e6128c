"""Iterative graph algorithms implemented with joins and aggregations.

Neighbours are never collected into adjacency lists, so a high-degree node costs no more than its
edges. Intermediate state is materialized to shared scratch storage, which truncates query plans
and protects against executor loss.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.measures import zero_if_null
from hourmart.operators.joins import filter_not_null, join_summary
from hourmart.storage.scratch import materialize, scratch_path

# Checkpoint interval for PageRank scores. Iterations between checkpoints reuse one edge shuffle.
ITERATIONS_PER_PLAN = 5


def roll_up_tree(nodes: DataFrame) -> DataFrame:
    """Compute each node's `root`, `depth` and `total` from (`node`, `parent`, `amount`) rows.

    `total` is the sum of amounts over the node and its descendants. A node with a null or unknown
    parent is a root. All three columns are null for nodes in a cycle and their descendants.

    Uses pointer jumping: each iteration adds a node's running total to its current `ancestor` and
    doubles the distance of that pointer. A tree of depth d takes about log2(d) iterations.
    """
    amount_type = nodes.schema["amount"].dataType
    parents = nodes.selectExpr("node AS parent", "node AS ancestor")
    initial_state = join_summary(nodes, parents, ["parent"], "left").selectExpr(
        "node", "amount", "ancestor", "node AS root", "0 AS depth", "amount AS total"
    )
    is_pending = F.col("ancestor").isNotNull()
    state = materialize(initial_state)
    distance = 1
    prev_pending_count = None
    # If an iteration resolves no new nodes, all pending nodes are in or below a cycle.
    while (pending_count := state.filter(is_pending).count()) not in (
        0,
        prev_pending_count,
    ):
        ancestors = state.selectExpr(
            "node AS ancestor", "struct(ancestor, root, depth) AS above"
        )
        subtotals = state.groupBy(F.col("ancestor").alias("node")).agg(
            F.sum("total").alias("below")
        )
        with_subtotals = state.join(subtotals, "node", "left")
        next_state = join_summary(
            with_subtotals, ancestors, ["ancestor"], "left"
        ).select(
            "node",
            "amount",
            "above.ancestor",
            F.coalesce("above.root", "root").alias("root"),
            F.coalesce(F.col("above.depth") + distance, "depth").alias("depth"),
            (F.col("total") + zero_if_null("below")).cast(amount_type).alias("total"),
        )
        state = materialize(next_state)
        distance = distance * 2
        prev_pending_count = pending_count
    result_cols = [
        F.when(~is_pending, F.col(name)).alias(name)
        for name in ("root", "depth", "total")
    ]
    return state.select("node", "amount", *result_cols)


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each `node` with its `component`, given undirected (`node`, `neighbour`) edges.

    Each distinct value of `keys` defines a separate graph. A component's label is one of its
    nodes. To include an isolated node, give it a self-loop.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the nearby
    node with the lowest hash, so an iteration shrinks any graph, even a path, by a constant factor.
    """
    edges, mappings = materialize(edges), []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_merge_into_lowest_hash(edges, keys, seed=len(mappings)))
        )
        edges = materialize(_contract_edges(edges, mappings[-1], keys))
    return reduce(
        lambda acc, mapping: _compose_component_labels(mapping, acc, keys),
        reversed(mappings),
    )


def page_rank(
    edges: DataFrame, node_cols: Sequence[str], iterations: int, damping: float
) -> DataFrame:
    """Compute each node's weighted PageRank `score` over a symmetric edge list.

    Each edge has a `weight`. `node_cols` identify its source node, and the same columns prefixed
    with `to_` identify its target node.
    """
    target_cols = [F.col(f"to_{name}").alias(name) for name in node_cols]
    edges = materialize(edges)
    nodes = materialize(
        edges.groupBy(*node_cols).agg(F.sum("weight").alias("strength"))
    )
    transition_prob = F.expr("double(weight) / double(strength) AS share")
    transitions = materialize(
        join_summary(edges, nodes, node_cols)
        .select("*", transition_prob)
        .drop("weight", "strength")
    )

    uniform_score = 1 / max(nodes.count(), 1)
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )
    scores = nodes.select(*node_cols, F.lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        contributions = join_summary(transitions, scores, node_cols, match_nulls=True)
        scores = contributions.groupBy(*target_cols).agg(next_score.alias("score"))
    return scores


def nearest_seeds(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search in which nodes that share a group are adjacent.

    `memberships` has columns (`node`, `group`) and `seeds` has `node`. Returns each reachable node
    with its nearest `seed` and the distance in `hops`. Ties go to the lowest seed.

    Visited groups are dropped, so each hop reads fewer memberships than the previous one.
    """
    spark = seeds.sparkSession
    levels_path = scratch_path(seeds.sparkSession, "levels")
    frontier = seeds.selectExpr("node", "0 AS hops", "node AS seed")
    reader = spark.read.schema(frontier.schema).option("recursiveFileLookup", True)
    for hops in count():
        frontier.write.parquet(f"{levels_path}/{hops}")
        frontier = reader.parquet(f"{levels_path}/{hops}")
        if frontier.isEmpty():
            return reader.parquet(levels_path)
        group_seeds = _propagate_seed(memberships, frontier, "node", "group")
        with_seeds = materialize(
            join_summary(memberships, group_seeds, ["group"], "left")
        )
        memberships = with_seeds.filter("seed IS NULL").drop("seed")
        reached = (
            filter_not_null(with_seeds, "seed")
            .groupBy("node")
            .agg(F.min("seed").alias("seed"))
        )
        unvisited = reached.join(frontier, "node", "left_anti")
        frontier = unvisited.select("node", F.lit(hops + 1).alias("hops"), "seed")


def _propagate_seed(
    memberships: DataFrame, frontier: DataFrame, join_key: str, group_key: str
) -> DataFrame:
    return (
        join_summary(memberships, frontier, [join_key])
        .groupBy(group_key)
        .agg(F.min("seed").alias("seed"))
    )


def _merge_into_lowest_hash(
    edges: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Set each node's `component` to the node with the lowest hash within two hops."""
    min_hash_label = F.expr(
        f"min_by(component, xxhash64({seed}, component)) AS component"
    )
    endpoints = edges.select(*keys, F.array("node", "neighbour").alias("ends"))
    adjacency = endpoints.withColumn("node", F.explode("ends")).withColumn(
        "via", F.explode("ends")
    )
    one_hop_labels = (
        adjacency.withColumnRenamed("via", "component")
        .groupBy(*keys, "node")
        .agg(min_hash_label)
    )
    candidates = join_summary(
        adjacency,
        one_hop_labels.withColumnRenamed("node", "via"),
        [*keys, "via"],
        match_nulls=True,
    )
    return candidates.groupBy(*keys, "node").agg(min_hash_label)


def _contract_edges(
    edges: DataFrame, mapping: DataFrame, keys: Sequence[str]
) -> DataFrame:
    partially_mapped = join_summary(
        edges, mapping, [*keys, "node"], match_nulls=True
    ).selectExpr(*keys, "neighbour AS node", "component AS other")
    return (
        join_summary(partially_mapped, mapping, [*keys, "node"], match_nulls=True)
        .filter("component != other")
        .selectExpr(
            *keys,
            "least(component, other) AS node",
            "greatest(component, other) AS neighbour",
        )
        .distinct()
    )


def _compose_component_labels(
    mapping: DataFrame, next_mapping: DataFrame, keys: Sequence[str]
) -> DataFrame:
    final_labels = next_mapping.selectExpr(
        *keys, "node AS component", "component AS final"
    )
    return join_summary(
        mapping, final_labels, [*keys, "component"], "left", match_nulls=True
    ).selectExpr(*keys, "node", "coalesce(final, component) AS component")

"""Test graph algorithms against plain Python references on graphs with chains, hubs and cycles."""

from collections import defaultdict
from random import Random

import pytest

from hourmart.networks import algorithms, queries, staffing
from hourmart.registry import defining_sql
from hourmart.sources.staged import read_billed
from tests.helpers import assert_matches_sql, assert_same_rows, create_duckdb_connection

VALID_ENTRIES_SQL = """
    (SELECT DISTINCT * FROM src_timesheet_entries
     WHERE is_approved AND is_billable
       AND project_id IN (SELECT project_id FROM src_projects)
       AND employee_id IN (SELECT employee_id FROM src_employees))"""


def search(memberships, seeds) -> dict:
    """Map each reachable node to (hops, nearest seed) using BFS, breaking ties by lowest seed."""
    visited = frontier = {seed: (0, seed) for seed in seeds}
    while frontier:
        candidates = [
            (neighbour, (frontier[node][0] + 1, frontier[node][1]))
            for node, group in memberships
            if node in frontier
            for neighbour, neighbour_group in memberships
            if neighbour_group == group and neighbour not in visited
        ]
        frontier = dict(sorted(candidates, reverse=True))
        visited = visited | frontier
    return visited


def test_roll_up_tree_handles_deep_chains_hubs_and_cycles(spark):
    parents = {node: node - 1 for node in range(70)}
    parents |= {node: 33 for node in range(100, 140)}
    parents |= {
        200: None,
        300: 300,
        301: 300,
        400: 401,
        401: 402,
        402: 400,
        403: 402,
        404: 403,
    }

    def get_path_to_root(node: int) -> list[int]:
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return []
            path.append(parents[path[-1]])
        return path

    paths = {node: get_path_to_root(node) for node in parents}
    expected = [
        (
            (
                node,
                node,
                path[-1],
                len(path) - 1,
                sum(n for n in parents if node in paths[n]),
            )
            if path
            else (node, node, None, None, None)
        )
        for node, path in paths.items()
    ]
    rows = [(node, parent, node) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(rows, "node long, parent long, amount long")
    assert_same_rows(algorithms.roll_up_tree(nodes_df), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    edges = [("chain", node, node + 1) for node in range(150) if node != 99]
    edges += [("star", -1, node) for node in range(60)] + [("star", 2**40, 2**40)]
    edges += [(None, rng.randrange(120), rng.randrange(120)) for _ in range(80)]
    expected = []
    for graph, *endpoints in edges:
        edge_nodes = {(graph, endpoint) for endpoint in endpoints}
        merged = edge_nodes.union(
            *(members for members in expected if members & edge_nodes)
        )
        expected = [members for members in expected if not members & edge_nodes] + [
            merged
        ]

    actual = defaultdict(set)
    edges_df = spark.createDataFrame(edges, "graph string, node long, neighbour long")
    for graph, node, component in algorithms.connected_components(
        edges_df, ["graph"]
    ).collect():
        actual[graph, component].add((graph, node))
    assert set(map(frozenset, actual.values())) == set(map(frozenset, expected))


def test_nearest_seeds_prefers_fewest_hops_then_lowest_seed(spark):
    memberships = [(node, group) for node in range(9) for group in (node, node + 1)] + [
        (50, 50)
    ]
    actual_df = algorithms.nearest_seeds(
        spark.createDataFrame(memberships, "node long, group long"),
        spark.createDataFrame([(8,), (4,)], "node long"),
    )
    expected = search(memberships, [4, 8])
    assert (expected[0], expected[6], expected[7]) == ((4, 4), (2, 4), (1, 8))
    assert_same_rows(actual_df, [(node, *result) for node, result in expected.items()])


@pytest.mark.parametrize("source_name", ["messy_source", "sample_source"])
def test_delay_exposure_matches_reference_bfs(spark, request, source_name):
    source = request.getfixturevalue(source_name)
    with create_duckdb_connection(source) as db:
        assignments = db.sql(
            f"""SELECT DISTINCT project_id, employee_id FROM {VALID_ENTRIES_SQL}
                WHERE entry_date BETWEEN '2025-04-01' AND '2025-06-30'"""
        ).fetchall()
        overdue_projects = db.sql(
            """SELECT project_id FROM src_projects
               WHERE status = 'Active' AND planned_end_date < '2025-06-30'"""
        ).fetchall()
    staffed_projects = {project for project, _ in assignments}
    reachable = search(
        assignments, staffed_projects & {project for (project,) in overdue_projects}
    )
    assert any(hops for hops, _ in reachable.values())
    expected = [
        (project, *reachable.get(project, (None, None))) for project in staffed_projects
    ]
    assert_same_rows(queries.delay_exposure(spark, source), expected)


@pytest.mark.parametrize("source_name", ["messy_source", "sample_source"])
def test_key_people_rank_matches_reference_pagerank(spark, request, source_name):
    source = request.getfixturevalue(source_name)
    with create_duckdb_connection(source) as db:
        weighted_edges = db.sql(
            f"""SELECT employee_id, project_id, sum(hours)::DOUBLE FROM {VALID_ENTRIES_SQL}
                GROUP BY ALL HAVING sum(hours) > 0"""
        ).fetchall()
    adjacency = defaultdict(dict)
    for employee, project, hours in weighted_edges:
        adjacency["employee", employee]["project", project] = hours
        adjacency["project", project]["employee", employee] = hours
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        score_per_hour = {
            node: scores[node] / sum(adjacency[node].values()) for node in adjacency
        }
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(
                score_per_hour[neighbour] * hours
                for neighbour, hours in neighbours.items()
            )
            for node, neighbours in adjacency.items()
        }
    assert sum(scores.values()) == pytest.approx(1)
    expected = [(*node, score) for node, score in scores.items()]
    assert_same_rows(queries.key_people_rank(spark, source), expected)


def test_project_overlap_matches_sql_with_small_block_size(spark, messy_source):
    overlap_df = staffing.project_overlap(
        read_billed(spark, messy_source), block_size=2
    )
    assert_matches_sql(
        overlap_df, defining_sql(queries.project_staff_overlap), messy_source
    )

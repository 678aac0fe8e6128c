import random

import numpy as np
import pyarrow as pa
import pytest

from hourmart.llm import queries
from hourmart.llm.components import EDGE_SCHEMA, find_connected_components
from hourmart.llm.lookups import BROADCAST_ROWS_SETTING
from hourmart.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from hourmart.llm.shingles import hash_bands, compute_minhash_signatures, shingle_sets
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    brute_force_duplicate_groups,
    generate_text,
    read_sample_rows,
    smallest_in_reach,
)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def collect_duplicate_groups(result) -> dict[int, tuple[int, int]]:
    return {row.doc_id: (row.n_shingles, row.component_id) for row in result.collect()}


def test_sample_groups_match_brute_force(spark, sample_source):
    expected = brute_force_duplicate_groups(
        read_sample_rows(sample_source, "documents", "doc_id", "text"), 4
    )
    assert (
        collect_duplicate_groups(queries.document_duplicates(spark, sample_source))
        == expected
    )
    assert len({component for _, component in expected.values()}) < len(expected)


def test_threshold_boundaries_and_edge_case_texts(spark):
    texts = {
        1: make_numbered_words(0, 14),
        2: make_numbered_words(0, 12),
        3: make_numbered_words(100, 204),
        4: make_numbered_words(100, 183),
        5: "Two  WORDS",
        6: "\ttwo\nwords ",
        7: "É",
        8: "é",
        9: None,
        10: "",
        11: " \n",
        12: "la " * 5000,
        13: "la la la la la",
        14: make_numbered_words(1000, 201_000),
        -15: make_numbered_words(1000, 190_000),
    }
    rows = [(*row, "clash", 0) for row in texts.items()]
    documents = spark.createDataFrame(
        rows, f"{DOCUMENT_SCHEMA}, node string, n_shingles int"
    )
    groups = collect_duplicate_groups(group_near_duplicates(documents))
    assert groups == brute_force_duplicate_groups(list(texts.items()), 5)
    # A Jaccard similarity of exactly 80% matches and 79% does not. Texts with no words never match.
    assert [groups[doc_id] for doc_id in (2, 4, 6, 10)] == [
        (8, 1),
        (79, 4),
        (1, 5),
        (0, 10),
    ]


def test_finds_all_duplicates_in_dense_clusters(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(0)
    passage = generate_text(0, 100)
    base_words = generate_text(1, 120).split()
    shared_prefix_texts = [
        f"{passage} {generate_text(seed, rng.randint(8, 30))}" for seed in range(10, 70)
    ]
    sliding_window_texts = [
        make_numbered_words(10 * step, 10 * step + 100) for step in range(30)
    ]
    edited_texts = []
    for copy_id in range(80):
        edit_positions = rng.sample(range(len(base_words)), rng.randint(0, 3))
        edited_texts.append(
            " ".join(
                f"x{copy_id}" if i in edit_positions else w
                for i, w in enumerate(base_words)
            )
        )
    texts = shared_prefix_texts + sliding_window_texts + edited_texts
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    result = group_near_duplicates(documents, MinHashConfig(block_documents=2))
    assert collect_duplicate_groups(result) == brute_force_duplicate_groups(rows, 5)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_deduplication_keeps_one_row_per_group(spark, setting, broadcast_rows):
    setting(BROADCAST_ROWS_SETTING, broadcast_rows)
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (7, None),
        (8, None),
        (None, text),
    ]
    documents = spark.createDataFrame(
        [(*row, "x") for row in rows], f"{DOCUMENT_SCHEMA}, row string"
    )
    deduplicated = drop_near_duplicates(documents).collect()
    assert len(deduplicated) == 4
    assert set(deduplicated) == {(*row, "x") for row in rows[1:]}


def test_signature_and_band_collision_rates_match_theory():
    offsets = range(0, 400_000, 1000)
    left = shingle_sets(
        pa.array([make_numbered_words(start, start + 90) for start in offsets]), 1
    )
    right = shingle_sets(
        pa.array([make_numbered_words(start + 10, start + 100) for start in offsets]), 1
    )
    left = compute_minhash_signatures(left, 175)
    right = compute_minhash_signatures(right, 175)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(0.8 * 0.2 / 175)
    assert (hash_bands(left, 5) == hash_bands(right, 5)).mean() == pytest.approx(
        0.8**5, abs=0.02
    )


def test_connected_components_of_chain_and_star_with_small_partitions(spark):
    edges = [(node, node + 1) for node in range(200)] + [
        (999, node) for node in range(300, 600)
    ]
    edges += [(700, 700), (1, 0)]
    random.Random(0).shuffle(edges)
    components = find_connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), links_per_pool=40
    ).collect()
    assert sorted(components) == sorted(
        smallest_in_reach(sum(edges, ()), edges).items()
    )

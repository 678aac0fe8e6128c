"""Synthetic test corpora and reference implementations of the operators."""

import random
import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic sentences from a vocabulary of a few thousand words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def read_sample_rows(source: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{source}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row[name] for name in columns) for row in rows]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def smallest_in_reach(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_duplicate_groups(
    rows: list[tuple[int, str | None]], width: int
) -> dict[int, tuple[int, int]]:
    """Compare all pairs and map each ID to its shingle count and the minimum ID in its group."""
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in rows
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b), 1)
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    component_ids = smallest_in_reach(shingle_sets, edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def cosine_matrix(vectors: Iterable) -> np.ndarray:
    values = np.array(list(vectors), float)
    norms = np.sqrt((values**2).sum(axis=1))
    return np.array([(values * row).sum(axis=1) for row in values]) / np.outer(
        norms, norms
    )

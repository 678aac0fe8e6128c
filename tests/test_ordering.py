"""Test that block-wise ordering operators match a single window over each full group."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hourmart.operators import ordering
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def values() -> list[tuple]:
    """Generate rows with skewed group sizes, a null group key, many ties and mixed-sign amounts."""
    rng = Random(4)
    groups = ["hot"] * 400 + [None] * 30 + ["pair"] * 2 + ["single"]
    return [
        (group, row_id, row_id % 7, rng.choice([0, 5, 5, rng.randint(-(10**6), 10**6)]))
        for row_id, group in enumerate(groups)
    ]


@pytest.fixture
def rows(spark, setting, values):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.createDataFrame(values, "grp string, id long, day int, amount long")


def test_rank_and_accumulate(rows):
    order_by = [F.desc("amount"), F.asc("id")]
    group_window = Window.partitionBy("grp")
    ordered_window = group_window.orderBy(*order_by)
    assert_same_rows(
        ordering.rank_and_accumulate(rows, ["grp"], order_by, "amount"),
        rows.select(
            "*",
            F.row_number().over(ordered_window),
            F.sum("amount").over(ordered_window),
            F.sum("amount").over(group_window),
        ),
    )


@pytest.mark.parametrize("built_in_limit", [1000, 2])
def test_top_rows(rows, setting, values, built_in_limit):
    setting("spark.sql.optimizer.windowGroupLimitThreshold", built_in_limit)
    sorted_rows = sorted(values, key=lambda row: (-row[3], row[1]))
    expected = [
        (*row, rank)
        for group in {row[0] for row in values}
        for rank, row in enumerate(
            [row for row in sorted_rows if row[0] == group][:5], 1
        )
    ]
    assert_same_rows(
        ordering.top_rows(rows, ["grp"], [F.desc("amount"), F.asc("id")], 5), expected
    )


def test_add_preceding_max_and_following_min(rows):
    sparse_df = rows.withColumn("amount", F.nullif("amount", F.lit(5)))
    window = Window.partitionBy("grp").orderBy("day", "id")
    assert_same_rows(
        ordering.add_preceding_max(
            sparse_df, ["grp"], ["day", "id"], "amount", "found"
        ),
        sparse_df.select(
            "*", F.max("amount").over(window.rowsBetween(Window.unboundedPreceding, -1))
        ),
    )
    assert_same_rows(
        ordering.add_following_min(
            sparse_df, ["grp"], ["day", "id"], "amount", "found"
        ),
        sparse_df.select(
            "*", F.min("amount").over(window.rowsBetween(1, Window.unboundedFollowing))
        ),
    )


def test_compute_order_statistics(rows, values):
    positions = {
        "first": lambda n: F.lit(1),
        "third": lambda n: F.ceil(n / 3),
        "last": lambda n: n,
    }
    actual_df = ordering.compute_order_statistics(
        ordering.count_values(rows, ["grp"], "amount"), ["grp"], "amount", positions
    )
    groups = {
        group: sorted(row[3] for row in values if row[0] == group)
        for group, *_ in values
    }
    assert_same_rows(
        actual_df,
        [
            (group, vals[0], vals[(len(vals) - 1) // 3], vals[-1])
            for group, vals in groups.items()
        ],
    )

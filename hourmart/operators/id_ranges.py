"""Range predicates and Bloom filters for looking up a few entries without a full table scan."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET_RANGE_COUNT = 64
_BLOCK_BITS = range(0, 64, 4)

# Ids per 64-bit Bloom filter word. At the size cap, more ids only raise the false positive rate.
IDS_PER_WORD = 5
MOST_WORDS = 1 << 20


@dataclass(frozen=True)
class KeyLookup:
    """A lookup of rows that satisfy the SQL predicate `where` and whose `key` is in `wanted`."""

    key: str
    wanted: DataFrame
    where: str = "true"

    def scan_filter(self) -> Column:
        """Return a predicate that can be pushed down to the scan and keeps all matching rows."""
        condition = F.expr(self.where)
        return (
            near_ids(self.wanted) & condition if self.key == "entry_id" else condition
        )


def near_ids(lookup_keys: DataFrame) -> Column:
    """Build a pushdown predicate of a few `entry_id` ranges that cover all ids in `lookup_keys`.

    Entries are stored roughly sorted by id, so Parquet skips most data outside these ranges.
    """
    count_exprs = [
        f"approx_count_distinct(shiftright(entry_id, {bits}), 0.2)"
        for bits in _BLOCK_BITS
    ]
    block_counts = zip(_BLOCK_BITS, lookup_keys.selectExpr(*count_exprs).first())
    bits = next(bits for bits, count in block_counts if count <= TARGET_RANGE_COUNT)
    bounds = lookup_keys.groupBy(F.shiftright("entry_id", bits)).agg(
        F.min("entry_id"), F.max("entry_id")
    )
    predicates = [
        f"entry_id BETWEEN {low} AND {high}"
        for _, low, high in bounds.dropna().collect()
    ]
    return F.expr(" OR ".join(predicates) or "false")


def split_by_bloom_filter(
    df: DataFrame, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` by `entry_id` into possible matches for `lookup_keys` and definite non-matches.

    The Bloom filter has a bounded size and is broadcast, so the split does not shuffle `df`. Only
    the possible matches, which include some false positives, need a shuffle for an exact result.
    """
    joined, might_match = _join_bloom_filter(df, lookup_keys, "entry_id")
    candidates = joined.filter(might_match)
    non_matches = joined.filter(~might_match)
    return candidates.select(*df.columns), non_matches.select(*df.columns)


def prefilter_for_lookups(df: DataFrame, lookups: Sequence[KeyLookup]) -> DataFrame:
    """Prefilter `df` for `lookups` on different keys in one scan. May return false positives."""
    joined = df.filter(reduce(or_, (lookup.scan_filter() for lookup in lookups)))
    predicates = []
    for lookup in lookups:
        joined, might_match = _join_bloom_filter(joined, lookup.wanted, lookup.key)
        predicates.append(might_match & F.expr(lookup.where))
    return joined.filter(reduce(or_, predicates)).select(*df.columns)


def _join_bloom_filter(
    df: DataFrame, lookup_keys: DataFrame, key: str
) -> tuple[DataFrame, Column]:
    """Return `df` joined to its Bloom filter words for `key`, and the membership test predicate."""
    num_words = min(lookup_keys.count() // IDS_PER_WORD + 1, MOST_WORDS)
    key_hash = f"xxhash64(bigint({key}))"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 18), {num_words})")
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    word_col, bits_col = f"{key}_word", f"{key}_bits"
    bloom_filter = lookup_keys.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bitmask).alias(bits_col)
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    return joined, F.col(bits_col).bitwiseAND(bitmask).eqNullSafe(bitmask)

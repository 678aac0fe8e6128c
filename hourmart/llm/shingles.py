"""Word shingling, circulant MinHash signatures and exact Jaccard similarity."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hourmart.llm.tasks import make_list_array
from hourmart.llm.words import as_bytes, split_words

# Odd multipliers with well-mixed bits: one for combining hashes, and a pair for each permutation.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SIGMA_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
PI_MULTIPLIERS = np.uint32(0x7FEB352D), np.uint32(0x846CA68B)

# Chunk sizes that keep the working arrays within the CPU cache.
SHINGLES_PER_CHUNK = 1 << 16
CELLS_PER_CHUNK = 1 << 21


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return each text's distinct shingles of `width` words, as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width`
    words yields one shingle; a null text, or one without words, yields none.
    """
    words = split_words(texts)
    vocabulary = as_bytes(pc.ascii_lower(words.vocabulary))
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that short texts still produce a complete shingle.
    padded = np.insert(word_hashes[words.codes], np.repeat(words.offsets[1:], width), 0)
    shingle_hashes = _combine_hashes(
        [padded[i : len(padded) - width + i] for i in range(width)]
    ).view(np.int64)
    sets = []
    for text_index, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        num_shingles = max(end - start - width + 1, min(end - start, 1))
        sorted_hashes = np.sort(
            shingle_hashes[start + text_index * width :][:num_shingles]
        )
        is_first_occurrence = np.ones(num_shingles, bool)
        is_first_occurrence[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        sets.append(sorted_hashes[is_first_occurrence])
    return make_list_array(
        np.concatenate([shingle_hashes[:0], *sets]), np.cumsum([0, *map(len, sets)])
    )


def compute_minhash_signatures(sets: pa.ListArray, num_hashes: int) -> np.ndarray:
    """Compute `num_hashes` C-MinHash values per set from two permutations (Li and Li, 2022).

    The first permutation maps the shingles to 2**32 positions. Element k of the signature is the
    minimum over those positions of the second permutation, circularly shifted by k.
    """
    positions = _permute(
        (sets.flatten().to_numpy() >> 32).astype(np.uint32), SIGMA_MULTIPLIERS
    )
    set_indices = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    signatures = np.full((len(sets), num_hashes), np.iinfo(np.uint32).max, np.uint32)
    for chunk_start in range(0, len(positions), SHINGLES_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + SHINGLES_PER_CHUNK)
        set_starts = np.flatnonzero(np.diff(set_indices[chunk], prepend=-1))
        minima = [
            np.minimum.reduceat(
                _permute(positions[chunk] - np.uint32(shift), PI_MULTIPLIERS),
                set_starts,
            )
            for shift in range(num_hashes)
        ]
        rows = set_indices[chunk][set_starts]
        signatures[rows] = np.minimum(signatures[rows], np.transpose(minima))
    return signatures


def hash_bands(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of each signature, salted with the band index."""
    rows = [signatures[:, row::rows_per_band] for row in range(rows_per_band)]
    band_indices = np.broadcast_to(
        np.arange(rows[0].shape[1], dtype=np.uint64), rows[0].shape
    )
    return _combine_hashes([band_indices, *rows]).view(np.int64)


def find_similar_pairs(
    sets: pa.ListArray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of non-empty `sets` with Jaccard similarity of at least `threshold`.

    Intersection sizes come from multiplying the shared shingles' incidence matrix by its transpose.
    """
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    equals_previous = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    num_shared = columns[-1] + 1 if len(columns) else 0

    intersection = np.zeros((len(sets), len(sets)), np.int64)
    chunk_width = CELLS_PER_CHUNK // len(sets) + 1
    for start in range(0, num_shared, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (len(sets), min(chunk_width, num_shared - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = np.maximum(sizes[:, None] + sizes - intersection, 1)
    return np.nonzero(
        np.triu(threshold.denominator * intersection >= threshold.numerator * union, 1)
    )


def _permute(
    values: np.ndarray, multipliers: tuple[np.uint32, np.uint32]
) -> np.ndarray:
    """Apply a bijection of the 32-bit integers to `values` in place."""
    values *= multipliers[0]
    values ^= values >> 15
    values *= multipliers[1]
    return values


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    """Combine `parts` element-wise into an order-sensitive hash."""
    state = np.zeros(parts[0].shape, np.uint64)
    for part in parts:
        state += part
        state *= HASH_MULTIPLIER
        state ^= state >> 29
    return state

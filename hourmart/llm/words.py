"""Split a batch of texts into dictionary-encoded words, to process each vocabulary entry once."""

from collections.abc import Callable, Sequence
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Value = TypeVar("Value")

REMEMBERED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 48


class Words(NamedTuple):
    """Text i consists of the `vocabulary` entries at `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, split_before: bytes = b"") -> Words:
    """Split on ASCII whitespace, and between an ASCII letter and any byte in `split_before`.

    A null text has no words. The vocabulary may contain duplicates.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_space = (data == ord(" ")) | _in_byte_range(data, "\t", "\r")
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    if split_before:
        is_letter = _in_byte_range(data | 0x20, "a", "z")
        after_letters = np.flatnonzero(is_letter[:-1] & ~(is_letter | is_space)[1:]) + 1
        is_boundary[after_letters[np.isin(data[after_letters], list(split_before))]] = (
            True
        )
    starts = np.flatnonzero(is_boundary[:-1] & ~is_space)

    # Keeping trailing whitespace makes the words contiguous, so the array can be built zero-copy.
    word_offsets = pa.py_buffer(np.append(starts, len(data)))
    untrimmed = pa.LargeStringArray.from_buffers(
        len(starts), word_offsets, pa.py_buffer(data)
    )
    encoded = untrimmed.dictionary_encode()
    vocabulary = pc.ascii_rtrim_whitespace(encoded.dictionary)
    return Words(
        vocabulary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.fill_null("")
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def segment_maxima(values: np.ndarray, offsets: np.ndarray, empty: float) -> np.ndarray:
    """Return the maximum of each `values[offsets[i]:offsets[i + 1]]`, or `empty` if it is empty.

    The segments must cover all values.
    """
    maxima = np.full(len(offsets) - 1, empty, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    maxima[is_nonempty] = np.maximum.reduceat(values, offsets[:-1][is_nonempty])
    return maxima


class WordCache(Generic[Value]):
    """A bounded cache for the per-word results of an expensive function."""

    def __init__(self, compute: Callable[[list[str]], Sequence[Value]]):
        self._compute = compute
        self._known: dict[bytes, Value] = {}

    def __call__(self, vocabulary: pa.Array) -> list[Value]:
        words = as_bytes(vocabulary)
        values = list(map(self._known.get, words))
        misses = [i for i, value in enumerate(values) if value is None]
        if len(self._known) + len(misses) > REMEMBERED_WORDS:
            # Evict the newest entries first, since frequent words tend to be cached early.
            for _ in range(min(len(misses), len(self._known))):
                self._known.popitem()
        computed = self._compute([words[i].decode(errors="replace") for i in misses])
        for i, value in zip(misses, computed, strict=True):
            values[i] = value
            if len(words[i]) <= MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = value
        return values


def _in_byte_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))

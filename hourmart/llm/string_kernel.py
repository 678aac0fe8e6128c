"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and its Nyström approximation.

Two strings are similar if they share three-character subsequences. A subsequence's weight decays
with each character it skips, so an inserted character weakens a match without breaking it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SUBSEQUENCE_LENGTH = 3
CODE_POINT_BITS = 21
STRINGS_PER_BLOCK = 256


@dataclass(frozen=True)
class _SubsequenceBlock:
    """Row indices, subsequences and subsequence weights for a block of equal-length strings."""

    rows: np.ndarray
    subsequences: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class KernelExpansion:
    """A weighted sum of landmark kernels, precomputed as one weight per subsequence."""

    subsequences: pa.Array
    weights: np.ndarray
    decay: float

    def __call__(self, strings: Sequence[str]) -> np.ndarray:
        values = np.zeros(len(strings), np.float32)
        weights = np.append(self.weights, np.float32(0))
        for block in _iter_subsequence_blocks(strings, self.decay):
            columns = _lookup_column_indices(block.subsequences, self.subsequences)
            values[block.rows] = np.einsum("ij,ij->i", weights[columns], block.weights)
        return values


class NystromMap:
    """A feature map whose dot products approximate the normalised kernel (exact on `landmarks`)."""

    def __init__(self, landmarks: Sequence[str], decay: float):
        self._decay = decay
        subsequences = [
            block.subsequences.ravel()
            for block in _iter_subsequence_blocks(landmarks, decay)
        ]
        self._subsequences = pa.array(np.unique(np.concatenate(subsequences)))
        self._landmarks = np.zeros(
            (len(landmarks), len(self._subsequences)), np.float32
        )
        for rows, profiles in self._profiles(landmarks):
            self._landmarks[rows] = profiles
        eigenvalues, eigenvectors = np.linalg.eigh(
            (self._landmarks @ self._landmarks.T).astype(float)
        )
        above_tolerance = eigenvalues > 1e-4
        self._whitening = eigenvectors[:, above_tolerance] / np.sqrt(
            eigenvalues[above_tolerance]
        )

    def kernel(self, strings: Sequence[str]) -> np.ndarray:
        """Compute the normalised kernel between each string and each landmark."""
        kernel_matrix = np.zeros((len(strings), len(self._landmarks)), np.float32)
        for rows, profiles in self._profiles(strings):
            kernel_matrix[rows] = profiles @ self._landmarks.T
        return kernel_matrix

    def features(self, strings: Sequence[str]) -> np.ndarray:
        return self.kernel(strings) @ self._whitening

    def expansion(self, coefficients: np.ndarray) -> KernelExpansion:
        """Return a callable for `features(strings) @ coefficients` with no per-landmark cost."""
        weights = (self._whitening @ coefficients).astype(np.float32) @ self._landmarks
        return KernelExpansion(self._subsequences, weights, self._decay)

    def _profiles(
        self, strings: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and each string's total weight per landmark subsequence, by block."""
        num_columns = len(self._subsequences) + 1
        for block in _iter_subsequence_blocks(strings, self._decay):
            indices = _lookup_column_indices(block.subsequences, self._subsequences)
            indices = indices + num_columns * np.arange(len(indices))[:, None]
            totals = np.bincount(
                indices.ravel(), block.weights.ravel(), num_columns * len(indices)
            )
            yield block.rows, totals.reshape(-1, num_columns)[:, :-1].astype(np.float32)


def _iter_subsequence_blocks(
    strings: Sequence[str], decay: float
) -> Iterator[_SubsequenceBlock]:
    """Yield the weighted subsequences of the non-empty `strings`, in blocks.

    Strings must be short. Each is padded with a space on both sides to mark its boundaries.
    """
    lengths = np.fromiter(map(len, strings), int, len(strings))
    for length in np.unique(lengths[lengths > 0]).tolist():
        char_indices = _subsequence_indices(length + 2)
        weights = (decay ** (char_indices[-1] - char_indices[0])).astype(np.float32)
        same_length_rows = np.flatnonzero(lengths == length)
        for rows in np.split(
            same_length_rows,
            range(STRINGS_PER_BLOCK, len(same_length_rows), STRINGS_PER_BLOCK),
        ):
            padded = "".join([f" {strings[row]} " for row in rows.tolist()]).encode(
                "utf-32-le"
            )
            code_points = (
                np.frombuffer(padded, "<u4").reshape(len(rows), -1).astype(np.int64)
            )
            subsequences = sum(
                (code_points << CODE_POINT_BITS * position).take(indices, axis=1)
                for position, indices in enumerate(char_indices)
            )
            yield _SubsequenceBlock(
                rows, subsequences, weights / _norms(code_points, decay)[:, None]
            )


@cache
def _subsequence_indices(length: int) -> np.ndarray:
    return np.array(list(combinations(range(length), SUBSEQUENCE_LENGTH))).T


def _norms(code_points: np.ndarray, decay: float) -> np.ndarray:
    """Compute sqrt(K(s, s)) for each string s, extending matches one character at a time."""
    matches = (code_points[:, :, None] == code_points[:, None, :]).astype(np.float32)
    positions = np.arange(code_points.shape[1])
    decay_matrix = np.triu(decay ** np.abs(positions - positions[:, None]), 1).astype(
        np.float32
    )
    match_weights = matches
    for _ in range(SUBSEQUENCE_LENGTH - 1):
        match_weights = matches * (decay_matrix.T @ match_weights @ decay_matrix)
    return np.sqrt(match_weights.sum(axis=(1, 2)))


def _lookup_column_indices(
    subsequences: np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    """Return each subsequence's index in `vocabulary`, or `len(vocabulary)` if it is missing."""
    indices = pc.index_in(pa.array(subsequences.ravel()), vocabulary).fill_null(
        len(vocabulary)
    )
    return indices.to_numpy().reshape(subsequences.shape)

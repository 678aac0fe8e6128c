"""Binary quantization of unit vectors with an error bound (RaBitQ; Gao and Long, 2024).

Each vector is randomly rotated and quantized to its sign bits. The cosine similarity between the
vector and its code is stored as a correction factor. The inner product of the code with any other
vector, divided by this factor, is an unbiased estimate of the true inner product.
"""

import math
from functools import lru_cache

import numpy as np

ROUNDING_TOLERANCE = 1e-4


def rotate(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    return (unit_vectors @ _random_rotation_matrix(unit_vectors.shape[1], seed)).astype(
        np.float32
    )


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factor of each vector."""
    factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    return np.packbits(rotated > 0, axis=1), factors


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Estimate cosine similarities between encoded (rows) and `rotated` (columns) vectors."""
    dims = rotated.shape[1]
    signs = 2 * np.unpackbits(codes, axis=1, count=dims).astype(np.float32) - 1
    return signs / (math.sqrt(dims) * factors[:, None]) @ rotated.T


def compute_estimate_lower_bounds(
    factors: np.ndarray, dims: int, threshold: float, miss_probability: float
) -> np.ndarray:
    """Return each code's lower bound on the estimate for pairs with cosine >= `threshold`.

    The bound fails with probability at most `miss_probability`. The estimation error comes from
    the inner product of the components of the code and of the other vector that are orthogonal
    to the encoded vector; the rotation makes their relative direction uniformly random.
    """
    max_alignment = min(
        1, math.sqrt(-2 * math.log(miss_probability) / max(dims - 1, 1))
    )
    code_error = np.sqrt(np.maximum(1 - factors**2, 0)) / factors
    return (
        threshold
        - max_alignment * math.sqrt(1 - threshold**2) * code_error
        - ROUNDING_TOLERANCE
    )


@lru_cache(maxsize=4)
def _random_rotation_matrix(dims: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))

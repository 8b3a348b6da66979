"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction, and a unit vector passes every filter within a spherical cap around it. Similar vectors are
likely to share a filter. Each direction combines one codeword from each of a few orthogonal blocks of the space, so a
vector's filters can be list-decoded from billions of candidates with a few thousand inner products.

A product code covers the sphere unevenly. A global threshold would have to be low enough for vectors in poorly covered
regions, and would give the others thousands of filters. Each vector's threshold is therefore relative to its
best-matching direction, which achieves the same recall with a quarter of the filters or fewer.
"""

from dataclasses import dataclass
from math import acos, ceil, log, pi, sqrt

import numpy as np

_MIN_CODEWORDS = 32
_MAX_CODEWORDS = 4096
_CALIBRATION_PAIRS = 2000
_MIN_DEPTH = 1e-4
_BISECTION_STEPS = 4
_DECODE_BATCH_SIZE = 128

SKETCH_BITS = 256


@dataclass(frozen=True)
class CapFilters:
    """Locality-sensitive filters defined by a product code and a cap depth.

    Attributes:
        codewords: Array of shape (blocks, codewords, dimension). Summing one codeword per block gives a unit vector.
        depth: A vector passes the filters whose inner product with it is at most this far below the maximum.
    """

    codewords: np.ndarray
    depth: float

    @classmethod
    def design(
        cls,
        dimension: int,
        num_filters: int,
        min_cosine: float,
        recall: float,
        seed: int = 0,
    ) -> "CapFilters":
        """Build roughly ``num_filters`` filters with the smallest caps that achieve ``recall`` at ``min_cosine``.

        Recall is the fraction of pairs that share a filter, and is higher for more similar pairs. The depth is
        calibrated on random pairs, which is valid for any data because the code itself is randomly rotated.
        """
        rng = np.random.default_rng([seed, dimension])
        codewords = _generate_product_code(rng, dimension, num_filters)
        pairs = _sample_pairs_at_cosine(rng, dimension, min_cosine)

        def meets_recall(depth: float) -> bool:
            decoded = map(cls(codewords, depth).decode, pairs)
            collisions = np.intersect1d(
                *(
                    filter_ids * _CALIBRATION_PAIRS + indices
                    for indices, filter_ids in decoded
                )
            )
            return (
                len(np.unique(collisions % _CALIBRATION_PAIRS))
                >= recall * _CALIBRATION_PAIRS
            )

        low, high = _MIN_DEPTH, 2 * _MIN_DEPTH
        while not meets_recall(high):
            low, high = high, 1.5 * high
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            low, high = (low, mid) if meets_recall(mid) else (mid, high)
        return cls(codewords, high)

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (vector indices, filter ids) for the filters each unit vector passes, sorted by index, then id."""
        matches = [np.empty((2, 0), np.int64)]
        for start in range(0, len(vectors), _DECODE_BATCH_SIZE):
            indices, filter_ids = self._list(
                vectors[start : start + _DECODE_BATCH_SIZE]
            )
            matches.append(np.stack([indices + start, filter_ids]))
        return tuple(np.hstack(matches))

    def _list(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List-decode a batch block by block, deducting each codeword's gap to its block's maximum from the depth."""
        products = vectors.astype(np.float32) @ self.codewords.transpose(0, 2, 1)
        indices = np.arange(len(vectors))
        filter_ids = np.zeros(len(vectors), np.int64)
        remaining_depth = np.full(len(vectors), self.depth, np.float32)
        for gaps in products.max(axis=2, keepdims=True) - products:
            prefixes, codeword_ids = np.nonzero(
                gaps[indices] <= remaining_depth[:, None]
            )
            indices = indices[prefixes]
            filter_ids = filter_ids[prefixes] * gaps.shape[1] + codeword_ids
            remaining_depth = remaining_depth[prefixes] - gaps[indices, codeword_ids]
        return indices, filter_ids


def compute_sign_sketches(vectors: np.ndarray) -> np.ndarray:
    """Return the signs of SKETCH_BITS fixed random projections of each vector, packed into bytes."""
    normals = np.random.default_rng(vectors.shape[1]).standard_normal(
        (vectors.shape[1], SKETCH_BITS)
    )
    return np.packbits(vectors @ normals > 0, axis=1)


def max_sketch_distance(min_cosine: float) -> int:
    """Return the sketch Hamming distance exceeded by about one in a million pairs at exactly ``min_cosine``."""
    mismatch_prob = acos(min_cosine) / pi
    return (
        ceil(
            SKETCH_BITS * mismatch_prob
            + 5 * sqrt(SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
        )
        + 2
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    """Normalize each row to unit length. Rows must be non-zero."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _generate_product_code(
    rng: np.random.Generator, dimension: int, num_filters: int
) -> np.ndarray:
    num_blocks = min(
        max(ceil(log(max(num_filters, 2)) / log(_MAX_CODEWORDS)), 2), dimension
    )
    num_codewords = min(
        max(ceil(num_filters ** (1 / num_blocks)), _MIN_CODEWORDS), _MAX_CODEWORDS
    )
    subspaces = np.array_split(
        np.linalg.qr(rng.standard_normal((dimension, dimension)))[0], num_blocks
    )
    codewords = np.stack(
        [
            unit(rng.standard_normal((num_codewords, len(basis)))) @ basis
            for basis in subspaces
        ]
    )
    return (codewords / sqrt(num_blocks)).astype(np.float32)


def _sample_pairs_at_cosine(
    rng: np.random.Generator, dimension: int, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    vectors, orthogonal = rng.standard_normal((2, _CALIBRATION_PAIRS, dimension))
    vectors = unit(vectors)
    if dimension == 1:
        return vectors, vectors
    orthogonal = unit(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors, cosine * vectors + sqrt(1 - cosine**2) * orthogonal

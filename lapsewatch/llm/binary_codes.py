"""Binary codes for unit vectors using iterative quantisation (ITQ), with a Hamming-space index.

ITQ rotates the principal components until the data lie near the vertices of a hypercube, which
balances variance across the bits (Gong and Lazebnik, 2011). Each band of a code is the key of one
hash table, and similar codes collide in at least one table (Norouzi, Punjani and Fleet, "Fast
search in Hamming space with multi-index hashing", 2012).
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

WORD_BITS = 64

_ITERATIONS = 20
_MAX_WORDS = 64
_CALIBRATION_PAIRS = 4000
# Centring balances the bits, but widens the angles between vectors near the centroid. Capping the
# centroid's norm at this value means those angles at most double.
_MAX_CENTROID_NORM = 0.5


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing over binary codes with one 64-bit word per rotation.

    Each code is split into ``tables`` keys of ``key_bits`` bits. Two vectors are a candidate pair
    if they share a key and their Hamming distance is at most ``radius``.
    """

    centre: np.ndarray
    rotations: np.ndarray
    key_bits: int
    tables: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, cosine: float, recall: float, key_bits: int, seed: int
    ) -> "HammingIndex":
        """Fit an index with the fewest tables that reach ``recall`` at similarity ``cosine``.

        Recall is measured on sample vectors, each paired with a copy rotated by that angle. More
        similar pairs have higher recall. If adding rotations cannot reach the target, the keys are
        shortened, down to zero bits if necessary, which puts all vectors in the same bucket.
        """
        rng = np.random.default_rng(seed)
        mean = sample.mean(axis=0)
        centre = (
            mean * _MAX_CENTROID_NORM / max(np.linalg.norm(mean), _MAX_CENTROID_NORM)
        )
        calibration_pairs = _sample_pairs_at_cosine(sample, cosine, rng)
        max_miss_rate = (1 - recall) / 2
        rotations, xor_words = [], []
        for band_bits, num_words in product(
            range(key_bits, -1, -1), range(1, _MAX_WORDS + 1)
        ):
            if num_words > len(rotations):
                rotations.append(learn_rotation(sample - centre, rng))
                left, right = (
                    _pack_sign_bits((vectors - centre) @ rotations[-1])
                    for vectors in calibration_pairs
                )
                xor_words.append(left ^ right)
            xor_codes = np.hstack(xor_words[:num_words])
            miss_rates = np.logical_and.accumulate(
                _split_into_band_keys(xor_codes, band_bits) != 0, axis=1
            ).mean(axis=0)
            if miss_rates[-1] <= max_miss_rate:
                break
        num_tables = int((miss_rates > max_miss_rate).sum()) + 1
        radius = np.quantile(np.bitwise_count(xor_codes).sum(axis=1), 1 - max_miss_rate)
        return cls(
            centre,
            np.hstack(rotations[:num_words]),
            band_bits,
            num_tables,
            int(radius) + 1,
        )

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each row's binary code, truncating or tiling the model to fit its dimension."""
        dim = unit_vectors.shape[1]
        rotations = np.resize(self.rotations, (dim, self.rotations.shape[1]))
        return _pack_sign_bits((unit_vectors - np.resize(self.centre, dim)) @ rotations)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's key for every hash table."""
        return _split_into_band_keys(codes, self.key_bits)[:, : self.tables]


def learn_rotation(centred_sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a projection to 64 sign bits that minimizes quantisation error on the PCA components.

    Starting from a random rotation, alternate between taking signs and refitting the rotation (an
    orthogonal Procrustes problem). Each start converges to a different local optimum, so
    additional rotations add new information.
    """
    principal_axes = np.linalg.eigh(centred_sample.T @ centred_sample).eigenvectors[
        :, -WORD_BITS:
    ]
    components = centred_sample @ principal_axes
    rotation = _orthonormalize(rng.normal(size=(principal_axes.shape[1], WORD_BITS)))
    for _ in range(_ITERATIONS):
        # Add the previous rotation to preserve it in directions that a small sample does not span.
        rotation = _orthonormalize(
            components.T @ np.sign(components @ rotation) + rotation
        )
    return principal_axes @ rotation


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length, avoiding overflow and underflow when squaring."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _sample_pairs_at_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate vector pairs with the given cosine similarity.

    Each sampled vector is rotated towards another, so differences follow the data distribution.
    """
    anchors, targets = (rng.choice(sample, _CALIBRATION_PAIRS) for _ in range(2))
    targets = targets + rng.normal(scale=1e-3, size=targets.shape)
    orthogonal = targets - anchors * np.vecdot(anchors, targets)[:, None]
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def _pack_sign_bits(projected: np.ndarray) -> np.ndarray:
    return np.packbits(projected > 0, axis=1).view(np.uint64)


def _split_into_band_keys(codes: np.ndarray, band_bits: int) -> np.ndarray:
    if not band_bits:
        return np.zeros((len(codes), 1), np.uint64)
    shifts = np.arange(0, WORD_BITS - band_bits + 1, band_bits, dtype=np.uint64)
    keys = codes[:, :, None] >> shifts & np.uint64((1 << band_bits) - 1)
    return keys.reshape(len(codes), codes.shape[1] * len(shifts))

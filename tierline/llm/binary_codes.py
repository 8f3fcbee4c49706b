"""Binary quantization of unit vectors, based on RaBitQ (Gao and Long, 2024).

Each vector is zero-padded, randomly rotated and reduced to its sign bits. The correction factor is
the inner product of the vector and its code. Dividing the code by this factor gives the vector plus
an orthogonal error with a uniformly random direction. The inner product of two such reconstructions
under independent rotations is therefore an unbiased estimate of cosine similarity, with
sub-Gaussian tails whose width depends on the norms of the two errors.
"""

import math
from dataclasses import dataclass

import numpy as np

MIN_BITS = 256


@dataclass(frozen=True)
class Quantizer:
    """A binary quantizer using a random rotation with orthonormal columns and one row per bit."""

    rotation: np.ndarray

    @classmethod
    def of(cls, dimension: int, seed: int) -> "Quantizer":
        num_bits = max(MIN_BITS, 8 * math.ceil(dimension / 8))
        q, r = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_bits, dimension))
        )
        return cls(q * np.sign(np.diag(r)))

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sign bits and correction factor of each row."""
        rotated = unit_vectors @ self.rotation.T
        return rotated > 0, np.abs(rotated).sum(axis=1) / math.sqrt(len(self.rotation))

    def reconstruct(self, signs: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """Return an estimate of each encoded vector that is unbiased over random rotations."""
        signed_codes = signs * np.float32(2) - np.float32(1)
        scales = (factors * math.sqrt(len(self.rotation))).astype(np.float32)
        return signed_codes @ self.rotation.astype(np.float32) / scales[:, None]


def may_reach_threshold(
    left: np.ndarray, right: np.ndarray, threshold: float, miss_rate: float
) -> np.ndarray:
    """Return whether each pair's upper confidence bound on cosine similarity reaches ``threshold``.

    ``left`` and ``right`` must be reconstructions from independent quantizers. A pair whose true
    similarity meets the threshold is rejected with probability at most ``miss_rate``.
    """
    left_sq_error, right_sq_error = (
        np.maximum((v * v).sum(axis=1) - 1, 0) for v in (left, right)
    )
    sin_sq = np.float32(1 - max(threshold, 0) ** 2)
    variance_scale = (
        np.outer(left_sq_error + sin_sq, right_sq_error + sin_sq) - sin_sq * sin_sq
    )
    tail_factor = np.float32(2 * math.log(1 / miss_rate) / max(left.shape[1] - 1, 1))
    tolerance = np.float32(1e-4)
    return (
        left @ right.T + np.sqrt(tail_factor * np.abs(variance_scale))
        >= threshold - tolerance
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision without overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

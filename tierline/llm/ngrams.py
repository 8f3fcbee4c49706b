"""Sparse TF-IDF vectors of hashed character n-grams, computed over full texts."""

import string
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_BATCH = 1 << 19
_MAX_TEXTS = (1 << (32 - FEATURE_BITS)) - 1
# Map ASCII digits, punctuation and control characters to spaces; they carry no language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by row."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray


def count_ngrams(texts: list[bytes], max_n: int) -> SparseRows:
    """Count each text's hashed n-grams of 1 to ``max_n`` lowercase letters and spaces."""
    if len(texts) > _MAX_TEXTS:
        raise ValueError(f"pass at most {_MAX_TEXTS} texts at a time")
    padding = "\0" * max_n
    normalised = [
        f" {t.translate(_LETTERS_ONLY).decode(errors='replace').lower()} {padding}"
        for t in texts
    ]
    code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), np.uint32)
    row_ids = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in normalised]
    )
    is_space = code_points == ord(" ")
    keep_mask = ~(is_space & np.roll(is_space, 1))
    code_points = code_points[keep_mask]
    row_ids = row_ids[keep_mask]
    # Assign n-grams that start in the padding after a text to a sentinel row, dropped below.
    row_ids[code_points == 0] = len(texts)
    row_ids <<= np.uint32(FEATURE_BITS)

    keys, counts = np.zeros(0, np.uint32), np.zeros(0)
    for start in range(0, len(code_points) - max_n, _CHARS_PER_BATCH):
        end = min(start + _CHARS_PER_BATCH, len(code_points) - max_n)
        hashes = np.zeros(end - start, np.uint32)
        batch_keys = []
        for offset in range(max_n):
            hashes = (
                hashes ^ code_points[start + offset : end + offset]
            ) * _HASH_MULTIPLIER
            batch_keys.append(
                row_ids[start:end] | (hashes >> np.uint32(32 - FEATURE_BITS))
            )
        new_keys, new_counts = np.unique(np.concatenate(batch_keys), return_counts=True)
        if start:
            new_keys, inverse = np.unique(
                np.concatenate([keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        keys, counts = new_keys, new_counts
    keys = keys[: np.searchsorted(keys, np.uint32(len(texts) << FEATURE_BITS))].astype(
        np.intp
    )
    return SparseRows(keys >> FEATURE_BITS, keys & (FEATURES - 1), counts[: len(keys)])


def compute_tf_idf(texts: list[bytes], max_n: int, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF rows with sublinear TF; an ``idf`` of 0 masks a feature."""
    counts = count_ngrams(texts, max_n)
    values = (1 + np.log(counts.values.astype(np.float32))) * idf[counts.features]
    norms = np.sqrt(np.bincount(counts.rows, values * values, len(texts)))
    return SparseRows(
        counts.rows, counts.features, values / np.maximum(norms, 1e-9)[counts.rows]
    )

"""Fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) and exact intersection sizes."""

import numpy as np

from tierline.llm.arrays import GOLDEN_GAMMA, Ragged, mix64

EMPTY_BIN = np.iinfo(np.uint64).max
_BIN_BITS = np.uint64(16)
_CELLS_PER_BATCH = 1 << 22


def compute_similarity_sketches(sets: Ragged, size: int) -> np.ndarray:
    """Compute a similarity sketch of ``size`` coordinates for each set, one sketch per row.

    In each round, every element is hashed to a bin and a value, and a bin keeps the smallest
    value from the earliest round that hit it. For the first ``size`` rounds the bin is random.
    In round ``size + i`` all elements go to bin ``i``, so no bin of a non-empty set stays
    ``EMPTY_BIN``. The fraction of matching coordinates is an unbiased estimate of the Jaccard
    similarity and obeys Chernoff bounds. A large set needs one round, at one hash per element.
    """
    sketches = np.full((len(sets), size), EMPTY_BIN, np.uint64)
    elements = sets.values
    set_ids = sets.owners
    next_round = 0
    while len(elements):
        # Later rounds never overwrite earlier ones, so rounds can be batched for unfinished sets.
        rounds = np.arange(
            next_round, min(max(1, 2 * next_round), 2 * size), dtype=np.uint64
        )[:, None]
        hashes = mix64(elements + (rounds + np.uint64(1)) * GOLDEN_GAMMA)
        bins = (hashes.astype(np.uint16) * np.uint64(size)) >> _BIN_BITS
        if rounds[-1, 0] >= size:
            bins = np.where(rounds < size, bins, rounds % np.uint64(size))
        values = (rounds << (np.uint64(64) - _BIN_BITS)) | (hashes >> _BIN_BITS)
        flat_indices = set_ids * size + bins.view(np.int64)
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
        pending = (sketches == EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[pending]
        set_ids = set_ids[pending]
        next_round = next_round + len(rounds)
    return sketches


def compute_band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band to a signed 64-bit key, salted so that different bands share no keys."""
    salts = np.arange(sketches.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    return (
        mix64(sketches + salts)
        .reshape(len(sketches), bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the matrix of exact pairwise intersection sizes, with zeros on the diagonal."""
    _, inverse, set_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    shared = Ragged((np.cumsum(is_shared) - 1)[inverse], sets.offsets).where(
        is_shared[inverse]
    )
    rows = shared.owners
    columns = shared.values
    num_shared = int(is_shared.sum())
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    step = _CELLS_PER_BATCH // len(sets) + 1
    for start in range(0, num_shared, step):
        in_batch = (columns >= start) & (columns < start + step)
        incidence = np.zeros((len(sets), min(step, num_shared - start)), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(sizes, 0)
    return sizes

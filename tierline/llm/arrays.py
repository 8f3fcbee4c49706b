"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_SLICE_BYTES = 1 << 17
_SLICE_ROWS = 1 << 10


@dataclass(frozen=True)
class Ragged:
    """Rows of unequal length: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the row that holds it."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, keep: np.ndarray) -> "Ragged":
        kept = np.flatnonzero(keep)
        return Ragged(self.values[kept], np.searchsorted(kept, self.offsets))

    def as_sets(self) -> "Ragged":
        """Each row sorted and without repeats."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for index in range(len(self)):
            ordered.row(index).sort()
        fresh = np.ones(len(self.values) + 1, bool)
        fresh[1:-1] = ordered.values[1:] != ordered.values[:-1]
        fresh[self.offsets] = True
        return ordered.where(fresh[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit integers whose results look independent."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def ragged_arange(lengths: np.ndarray) -> Ragged:
    """For each length ``n``, the row ``0, 1, ..., n - 1``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return Ragged(np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths), offsets)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The bytes of each text; none for null."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Runs of whole texts, small enough for their working arrays to stay in the CPU's cache."""
    start, held = 0, 0
    for end, size in enumerate(pc.binary_length(texts).fill_null(0).to_pylist(), 1):
        held += size
        if held >= _SLICE_BYTES or end - start == _SLICE_ROWS or end == len(texts):
            yield slice(start, end), encode_utf8(texts[start:end])
            start, held = end, 0


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists, as the rows of a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix, as a column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def pack_bits(matrix: np.ndarray) -> pa.Array:
    """The rows of a boolean matrix, as a binary column with eight entries to the byte."""
    return pa.array([row.tobytes() for row in np.packbits(matrix, axis=1)], pa.binary())


def unpack_bits(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The inverse of ``pack_bits``, padded to whole bytes."""
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), -1
    )
    return np.unpackbits(packed, axis=1).view(bool)


def label_connected_components(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric adjacency matrix, the lowest node that it is connected with."""
    roots = np.arange(len(linked))
    for node in np.flatnonzero(linked.any(axis=1)):
        frontier = np.array([node] if roots[node] == node else [], int)
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & (roots != node))
    return roots

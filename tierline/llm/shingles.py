"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

import string

import numpy as np

from tierline.llm.arrays import GOLDEN_GAMMA, Ragged, ragged_arange, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_normalization_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    old = string.ascii_uppercase + separators
    new = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(old.encode(), new.encode())


SPLIT_AT_SPACE = _build_normalization_table(string.whitespace)
SPLIT_AT_PUNCTUATION = _build_normalization_table(
    string.whitespace + string.punctuation
)


def hash_words(
    texts: list[bytes], normalization_table: bytes = SPLIT_AT_SPACE
) -> Ragged:
    """Hash the words of each text in order. Long words are hashed in full, without truncation."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(normalization_table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_chunks = ragged_arange((lengths[long_words] - 1) // 8)
    indices = long_words[extra_chunks.owners]
    offsets = 8 * (extra_chunks.values + 1)
    np.add.at(
        hashes,
        indices,
        hash_chunks(starts[indices] + offsets, lengths[indices] - offsets),
    )

    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return Ragged(hashes, np.searchsorted(starts, text_starts))


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each ``width``-word shingle in order. A shorter text gives one shingle of all its words."""
    num_words, sizes = len(words.values), words.sizes
    remaining = np.repeat(words.offsets[1:], sizes) - np.arange(num_words)
    short_text_starts = words.offsets[:-1][(sizes > 0) & (sizes < width)]
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    hashes = np.zeros(num_words, np.uint64)
    # Iterate in reverse so a short text hashes the same as it would if width were its word count.
    for step in reversed(range(width)):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step : step + num_words]
        overrun = short_text_starts[remaining[short_text_starts] <= step]
        hashes[overrun] -= padded[overrun + step]
    is_shingle_start = remaining >= width
    is_shingle_start[short_text_starts] = True
    return Ragged(mix64(hashes), words.offsets).where(is_shingle_start)


def build_shingle_sets(texts: list[bytes], width: int) -> Ragged:
    """Return the distinct shingles of each text, sorted by hash."""
    return hash_shingles(hash_words(texts), width).as_sets()

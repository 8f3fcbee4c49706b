"""Benchmark decontamination using size-partitioned MinHash containment search.

The Jaccard similarity between a short benchmark item and a whole document approaches zero as the
document grows. Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and
for each partition a document is sketched in consecutive windows sized to that partition's items.

Suppose a document contains a fraction ``t`` of an item's ``q`` shingles, contiguous or not. For one
hash function, the item's min-hash shingle is in the document with probability ``t``, and is then
the minimum of its window of ``w`` with probability at least ``q / (q + w)``. Each partition uses
enough hash functions for its smallest item to collide at least once with high probability.

Every candidate is verified against the full shingle sets. The item index is sent to the executors
and each row is checked map-side, so the corpus is scanned once and never shuffled, regardless of
how many documents are contaminated. Extra passes are needed only when the items exceed one block,
in which case the results are joined back to the documents.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    octet_length,
    size,
    sort_array,
    zeroifnull,
)

from tierline.functions.values import make_unique_column_name
from tierline.llm.arrays import Ragged, ragged_arange, iter_text_slices, encode_utf8
from tierline.llm.frames import (
    lookup,
    configure_arrow_batch_size,
    row_key,
    with_prefix_sum,
)
from tierline.llm.shingles import SPLIT_AT_PUNCTUATION, hash_shingles, hash_words
from tierline.scratch import materialize

_MIN_WINDOW_SIZE = 8
_FILTER_MASK = np.uint32((1 << 20) - 1)
# Index overhead of one item's signature, expressed as equivalent bytes of text.
_SIGNATURE_BYTES = 256


@dataclass(frozen=True)
class ContainmentConfig:
    """Match threshold and recall settings for containment search.

    A document leaks an item if it contains at least ``percent`` of the item's distinct shingles.
    ``miss_probability`` bounds the false negative probability for such a pair. Items are indexed in
    blocks of ``block_bytes``, with one pass over the corpus per block.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_probability: float = 1e-7
    block_bytes: int = 32 << 20

    def hash_functions(self, min_item_size: int, window_size: int) -> int:
        """Return the number of hash functions required for a partition's signatures."""
        collision_prob = (
            self.percent / 100 * min_item_size / (min_item_size + window_size)
        )
        return math.ceil(math.log(self.miss_probability) / math.log1p(-collision_prob))


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return a row for each document and benchmark item (``item_id``, ``text``) it contains.

    Matching ignores ASCII case and punctuation. An item shorter than one shingle is matched as a
    single phrase. The output columns are ``doc_id``, ``text_hash`` (which distinguishes rows with
    a null or duplicate id), ``item_id``, ``shared``, ``item_shingles`` and ``containment``.

    Documents and items that are null or have no words never match. Duplicate rows on either side
    count once, and the result is empty if either input is empty. Texts are not truncated.
    """
    # A plain explode would add a filter for empty arrays, which evaluates the search UDF twice.
    return (
        _with_leaks(docs.select("doc_id", "text"), items, rule, "leaks")
        .select(row_key().alias("row"), explode_outer("leaks").alias("leak"))
        .where("leak IS NOT NULL")
        .select("row.*", "leak.*")
        .distinct()
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Summarize the ``find_leaks`` matches for each input row.

    The output columns are ``doc_id``, ``contaminated``, the sorted ``item_ids``, and their maximum
    ``containment``, which is 0 for a clean document.
    """
    return _with_leaks(docs.select("doc_id", "text"), items, rule, "leaks").select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        sort_array(array_distinct(array_compact("leaks.item_id"))).alias("item_ids"),
        zeroifnull(array_max("leaks.containment")).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop rows whose own text has a ``find_leaks`` match, preserving all columns."""
    leaks_col = make_unique_column_name("leaks", docs.columns)
    return (
        _with_leaks(docs, items, rule, leaks_col)
        .where(size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _with_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig, output_col: str
) -> DataFrame:
    """Add ``output_col``, an array of the leaks found in each row's text."""
    configure_arrow_batch_size(docs.sparkSession)
    blocks = _split_item_blocks(items, rule.block_bytes)
    if len(blocks) == 1:
        return docs.withColumn(output_col, _find_leaked_items(blocks[0], rule))
    key_col = make_unique_column_name("row", docs.columns)
    keyed_docs = docs.withColumn(key_col, row_key())
    # Materialize each pass before indexing the next block, so a task holds one block at a time.
    block_leaks = (
        materialize(
            keyed_docs.select(key_col, explode(_find_leaked_items(block, rule)))
        )
        for block in blocks
    )
    leaks = (
        reduce(DataFrame.union, block_leaks)
        .groupBy(key_col)
        .agg(collect_set("col").alias(output_col))
    )
    joined = lookup(keyed_docs, materialize(leaks), [key_col], "left")
    return joined.withColumn(output_col, coalesce(output_col, array())).drop(key_col)


def _split_item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate items and split them into blocks exceeding ``block_bytes`` by at most one item."""
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    item_bytes = octet_length("text") + _SIGNATURE_BYTES
    total_bytes = items.agg(zeroifnull(F.sum(item_bytes))).first()[0]
    if total_bytes <= block_bytes:
        return [items]
    with_offsets = materialize(
        with_prefix_sum(items, [], ["item_id", "text"], item_bytes)
    )
    starts = range(0, total_bytes, block_bytes)
    return [
        with_offsets.where(col("before").between(start, start + block_bytes - 1))
        for start in starts
    ]


@dataclass(frozen=True)
class SizePartition:
    """MinHash signatures of similarly sized items, sorted by hash value.

    Hash function ``i`` multiplies 32 bits of a shingle's hash by ``multipliers[i]``.
    """

    window: int
    multipliers: np.ndarray
    values: np.ndarray
    items: np.ndarray
    may_occur: np.ndarray

    @classmethod
    def of(
        cls,
        shingle_sets: dict[int, np.ndarray],
        window_size: int,
        rule: ContainmentConfig,
    ) -> "SizePartition":
        num_hashes = rule.hash_functions(
            min(map(len, shingle_sets.values())), window_size
        )
        multipliers = (
            np.random.default_rng(0).integers(1 << 32, size=num_hashes, dtype=np.uint32)
            | 1
        )
        signatures = np.concatenate(
            [
                np.outer(shingles.astype(np.uint32), multipliers).min(axis=0)
                for shingles in shingle_sets.values()
            ]
        )
        order = np.argsort(signatures)
        prefilter = np.zeros(_FILTER_MASK + 1, bool)
        prefilter[signatures & _FILTER_MASK] = True
        items = np.repeat(np.array(list(shingle_sets), np.int32), num_hashes)
        return cls(window_size, multipliers, signatures[order], items[order], prefilter)

    def collisions(self, shingles: Ragged) -> set[tuple[int, int]]:
        """Return (document, item) pairs where a window shares a MinHash value with the item."""
        windows = ragged_arange(-(-shingles.sizes // self.window))
        docs = windows.owners
        starts = shingles.offsets[docs] + windows.values * self.window
        # Pad each document's last window with its last shingle, which does not affect the minimum.
        indices = np.minimum(
            starts + np.arange(self.window)[:, None], shingles.offsets[docs + 1] - 1
        )
        window_hashes = shingles.values[indices].astype(np.uint32)
        signatures = np.concatenate(
            [
                (window_hashes * multiplier).min(axis=0)
                for multiplier in self.multipliers
            ]
        )

        hits = np.flatnonzero(self.may_occur.take(signatures & _FILTER_MASK))
        match_starts = np.searchsorted(self.values, signatures[hits])
        matches = ragged_arange(
            np.searchsorted(self.values, signatures[hits], "right") - match_starts
        )
        hit_docs = docs[hits[matches.owners] % max(len(docs), 1)]
        return set(
            zip(
                hit_docs.tolist(),
                self.items[match_starts[matches.owners] + matches.values].tolist(),
            )
        )


@dataclass(frozen=True)
class ItemIndex:
    """Index over one block of items, with their shingle sets and size partitions by shingle width."""

    percent: int
    sets: Ragged
    partitions: dict[int, list[SizePartition]]

    @classmethod
    def of(cls, texts: list[bytes], rule: ContainmentConfig) -> "ItemIndex":
        words = hash_words(texts, SPLIT_AT_PUNCTUATION)
        shingle_sets = hash_shingles(words, rule.shingle_words).as_sets()
        widths = np.minimum(words.sizes, rule.shingle_words).tolist()
        sets_by_partition = defaultdict(dict)
        for item in np.flatnonzero(shingle_sets.sizes).tolist():
            window_size = max(
                _MIN_WINDOW_SIZE, 1 << (len(shingle_sets.row(item)) - 1).bit_length()
            )
            sets_by_partition[widths[item], window_size][item] = shingle_sets.row(item)
        partitions = defaultdict(list)
        for (width, window_size), partition_sets in sets_by_partition.items():
            partitions[width].append(
                SizePartition.of(partition_sets, window_size, rule)
            )
        return cls(rule.percent, shingle_sets, dict(partitions))

    def leaks(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, shared shingles, item shingles) for each verified leak."""
        words = hash_words(texts, SPLIT_AT_PUNCTUATION)
        for width, partitions in self.partitions.items():
            shingles = hash_shingles(words, width)
            candidates = defaultdict(list)
            for partition in partitions:
                for doc, item in partition.collisions(shingles):
                    candidates[doc].append(item)
            for doc, items in candidates.items():
                doc_shingles = np.sort(shingles.row(doc))
                for item in items:
                    item_shingles = self.sets.row(item)
                    nearest = doc_shingles.take(
                        np.searchsorted(doc_shingles, item_shingles), mode="clip"
                    )
                    num_shared = np.count_nonzero(nearest == item_shingles)
                    if 100 * num_shared >= self.percent * len(item_shingles):
                        yield doc, item, num_shared, len(item_shingles)


def _find_leaked_items(block: DataFrame, rule: ContainmentConfig) -> Column:
    """Return an array column with one struct per item in ``block`` found in the row's ``text``."""
    item_table = block.toArrow()
    index = ItemIndex.of(encode_utf8(item_table["text"]), rule)
    item_ids = item_table["item_id"].combine_chunks()
    fields = {
        "item_id": block.schema["item_id"].dataType.simpleString(),
        "shared": "bigint",
        "item_shingles": "bigint",
        "containment": "double",
    }

    @arrow_udf(f"array<struct<{', '.join(map(': '.join, fields.items()))}>>")
    def search(texts: pa.Array) -> pa.Array:
        matches = sorted(
            (row_slice.start + text_index, *leak)
            for row_slice, text_batch in iter_text_slices(texts)
            for text_index, *leak in index.leaks(text_batch)
        )
        row_indices, item_indices, num_shared, item_sizes = (
            np.array(matches, np.int64).reshape(-1, 4).T
        )
        columns = [
            item_ids.take(item_indices),
            num_shared,
            item_sizes,
            num_shared / item_sizes,
        ]
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(columns, list(fields))
        )

    return search("text")

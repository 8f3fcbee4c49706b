"""Near-duplicate detection using similarity sketches, LSH banding and exact verification.

1. Each text is sketched once. Documents with identical shingle sets share one representative.
2. Documents with a matching sketch band share a bucket. Each bucket is keyed by its minimum
   member, the hub, which collapses a cluster's many buckets into a few.
3. A task compares the documents in a bucket on their full shingle sets. It emits a spanning forest
   rather than all pairs, so edges never outnumber documents.
4. An oversized bucket is split into blocks that each include the hub, which connects most of a
   large cluster. Cross-block edges are then found by prefix filtering, which has no false
   negatives: it prunes documents that only share a passage, and the rest are compared in tiles.

Texts are partitioned by ``handle``, a hash of id and text, so block sizes stay bounded even when
many texts share an id. Edges always connect the ids of the texts that were compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tierline.llm.arrays import (
    label_connected_components,
    iter_text_slices,
    to_list_array,
    encode_utf8,
)
from tierline.llm.frames import among, lookup, configure_arrow_batch_size, without
from tierline.llm.shingles import build_shingle_sets
from tierline.llm.sketches import (
    compute_band_keys,
    intersection_sizes,
    compute_similarity_sketches,
)
from tierline.llm.tiles import TILE_COLUMNS, assign_tiles
from tierline.operators.components import connected_components
from tierline.operators.skew import salted_join
from tierline.scratch import materialize

# Number of hashed counters for shingles in oversized buckets; small enough to fit in every task.
_NUM_COUNTERS = 1 << 20


@dataclass(frozen=True)
class JaccardSimilarityConfig:
    """Settings for the Jaccard similarity threshold and the candidate search.

    A pair exactly at the threshold shares no band with probability at most about
    ``(1 - (percent / 100) ** band_width) ** bands``, which is 5e-8 for the defaults. The block
    sizes limit the work per comparison and do not affect which documents match.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_width: int = 4
    block_documents: int = 256
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingle_words must be positive and percent from 1 to 100")

    def load(self) -> Column:
        """Return the block capacity a document consumes, in shingles."""
        return greatest("n_shingles", lit(self.block_shingles // self.block_documents))


def group_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarityConfig = JaccardSimilarityConfig()
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of their shingle sets.

    Two documents are connected if their similarity meets the threshold. Words are split on ASCII
    whitespace, with A to Z lowercased. The output has one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` (whether that is the
    row's own id).

    A text shorter than one shingle is treated as a single shingle. Rows with a null id, a null text
    or no words match nothing and are kept. Rows that share an id are treated as one document with
    the edges of all its texts. Texts are not truncated; other columns are ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    texts_df = texts_df.withColumn("handle", xxhash64("doc_id", "text"))
    schema = "doc_id bigint, handle bigint, n_shingles bigint, digest binary, bands array<bigint>"
    sketches_df = materialize(
        texts_df.mapInArrow(partial(_compute_sketches, similarity), schema)
    )
    valid_df = sketches_df.where("doc_id IS NOT NULL AND n_shingles > 0")
    representatives_df = materialize(
        valid_df.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.min("handle").alias("handle"),
            count("*").alias("copies"),
            any_value("bands").alias("bands"),
        )
    )
    duplicate_roots_df = representatives_df.where("copies > 1").select(
        "digest", col("doc_id").alias("root")
    )
    exact_edges_df = salted_join(
        valid_df.select("doc_id", "digest"), duplicate_roots_df, ["digest"]
    ).drop("digest")
    components_df = connected_components(
        exact_edges_df.union(_find_links(texts_df, representatives_df, similarity))
    )

    component = coalesce("component", "doc_id")
    sizes_df = sketches_df.select("doc_id", "n_shingles")
    return salted_join(
        sizes_df, components_df.toDF("doc_id", "component"), ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarityConfig = JaccardSimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``group_near_duplicates``, preserving all columns.

    If several rows share the group's smallest id, the one whose text sorts last is kept. Rows
    with a null id are always kept.
    """
    groups_df = group_near_duplicates(docs, similarity).where("doc_id IS NOT NULL")
    duplicates_df = materialize(
        groups_df.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    doc_id = col("doc_id").cast("bigint")
    unique_df = without(docs, doc_id, duplicates_df.select("doc_id"))
    repeated_ids_df = duplicates_df.where("kept")
    if repeated_ids_df.isEmpty():
        return unique_df
    selected_row = max_by(struct("*"), struct("text")).alias("chosen")
    repeated_rows_df = among(docs, doc_id, repeated_ids_df.select("doc_id"))
    return unique_df.union(
        repeated_rows_df.groupBy("doc_id").agg(selected_row).select("chosen.*")
    )


def _find_links(
    texts_df: DataFrame,
    representatives_df: DataFrame,
    similarity: JaccardSimilarityConfig,
) -> DataFrame:
    """Return verified edges that preserve the connectivity of all matching pairs within buckets."""
    bands_df = representatives_df.select(
        "handle", "n_shingles", explode("bands").alias("key")
    )
    members_df = materialize(
        _assign_hub_buckets(bands_df)
        .select("bucket", "handle", "n_shingles")
        .distinct()
    )
    required_blocks = ceil(F.sum(similarity.load()) / similarity.block_shingles).alias(
        "blocks"
    )
    oversized_buckets_df = materialize(
        members_df.groupBy("bucket").agg(required_blocks).where("blocks > 1")
    )
    texts_df = materialize(
        among(texts_df, col("handle"), members_df.select("handle")).distinct()
    )

    n_blocks = coalesce("blocks", lit(1))
    hashed_block = array(pmod(xxhash64("handle"), n_blocks))
    hub_blocks = when(col("handle") == col("bucket"), sequence(lit(0), n_blocks - 1))
    members_df = lookup(members_df, oversized_buckets_df, ["bucket"], "left")
    blocks_df = members_df.withColumn(
        "block", explode(hub_blocks.otherwise(hashed_block))
    )
    edges_df = _verify_candidates(blocks_df, ["bucket", "block"], texts_df, similarity)
    if oversized_buckets_df.isEmpty():
        return edges_df

    edges_df = materialize(edges_df)
    multi_block_texts_df = among(
        texts_df, col("handle"), members_df.where("blocks > 1").select("handle")
    )
    components_df = connected_components(edges_df).toDF("doc_id", "clan")
    handle_components_df = salted_join(
        multi_block_texts_df.drop("text"), components_df, ["doc_id"]
    ).drop("doc_id")
    candidates_df = materialize(
        _build_prefix_buckets(multi_block_texts_df, similarity).join(
            handle_components_df, "handle", "left"
        )
    )
    tiles_df = assign_tiles(candidates_df, "handle", similarity.block_shingles)
    return edges_df.union(
        _verify_candidates(
            tiles_df, list(TILE_COLUMNS), multi_block_texts_df, similarity
        )
    )


def _assign_hub_buckets(keyed_df: DataFrame) -> DataFrame:
    """Keep rows sharing a ``key``; add its hub (``bucket``) and minimum set size (``smallest``)."""
    hubs_df = (
        keyed_df.groupBy("key")
        .agg(
            F.min("handle").alias("bucket"),
            F.max("handle").alias("last"),
            F.min("n_shingles").alias("smallest"),
        )
        .where("bucket < last")
    )
    return salted_join(keyed_df, materialize(hubs_df.drop("last")), ["key"])


def _build_prefix_buckets(
    texts_df: DataFrame, similarity: JaccardSimilarityConfig
) -> DataFrame:
    """Bucket texts by prefix filtering so that every pair meeting the threshold shares a bucket.

    With shingles sorted by ascending frequency, the overlap of two sets is bounded by the suffix
    length (``left``) of either set from their first shared shingle. A document is therefore added
    to a shingle's bucket only if that suffix is long enough to meet the threshold against the
    bucket's smallest set. This holds for any fixed order, so counter collisions cost time but
    never cause a missed match.
    """
    counts_df = texts_df.mapInArrow(
        partial(_count_shingles, similarity), "counter bigint, n bigint"
    )
    counters, totals = counts_df.groupBy("counter").sum("n").toArrow().columns
    frequencies = np.zeros(_NUM_COUNTERS, np.float32)
    frequencies[counters.to_numpy()] = totals.to_numpy()

    schema = "handle bigint, n_shingles bigint, key bigint, left bigint"
    prefixes_df = materialize(
        texts_df.mapInArrow(partial(_extract_prefixes, similarity, frequencies), schema)
    )
    scaled_min_overlap = similarity.percent * (col("n_shingles") + col("smallest"))
    return (
        _assign_hub_buckets(prefixes_df)
        .where((100 + similarity.percent) * col("left") >= scaled_min_overlap)
        .select("bucket", "handle", similarity.load().alias("load"))
        .distinct()
    )


def _verify_candidates(
    candidates_df: DataFrame,
    group_cols: list[str],
    texts_df: DataFrame,
    similarity: JaccardSimilarityConfig,
) -> DataFrame:
    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        sets = build_shingle_sets(encode_utf8(tile["text"]), similarity.shingle_words)
        intersection = intersection_sizes(sets)
        union = sets.sizes[:, None] + sets.sizes - intersection
        adjacency = (intersection > 0) & (
            100 * intersection >= similarity.percent * union
        )
        ids = tile["doc_id"].to_numpy()
        roots = ids[label_connected_components(adjacency)]
        return pa.table({"doc_id": ids[ids != roots], "root": roots[ids != roots]})

    tiles = (
        candidates_df.select(*group_cols, "handle")
        .join(texts_df, "handle")
        .groupBy(*group_cols)
    )
    return tiles.applyInArrow(build_spanning_forest, "doc_id bigint, root bigint")


def _compute_sketches(
    similarity: JaccardSimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            sets = build_shingle_sets(texts, similarity.shingle_words)
            sketches = compute_similarity_sketches(
                sets, similarity.bands * similarity.band_width
            )
            columns = {
                "doc_id": batch["doc_id"][rows],
                "handle": batch["handle"][rows],
                "n_shingles": sets.sizes,
                "digest": [
                    xxhash.xxh3_128_digest(sets.row(row)) for row in range(len(sets))
                ],
                "bands": to_list_array(compute_band_keys(sketches, similarity.bands)),
            }
            yield pa.record_batch(columns)


def _count_shingles(
    similarity: JaccardSimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_COUNTERS, np.int64)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            np.add.at(
                counts,
                build_shingle_sets(texts, similarity.shingle_words).values
                % _NUM_COUNTERS,
                1,
            )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"counter": nonzero_indices, "n": counts[nonzero_indices]})


def _extract_prefixes(
    similarity: JaccardSimilarityConfig,
    frequencies: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each document's rarest shingles; any near-duplicate must share at least one of them."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            sets = build_shingle_sets(texts, similarity.shingle_words)
            row_ids = sets.owners
            sizes = sets.sizes[sets.owners]
            frequency_order = np.lexsort(
                (frequencies[sets.values % _NUM_COUNTERS], row_ids)
            )
            suffix_sizes = sets.offsets[row_ids + 1] - np.arange(len(row_ids))
            columns = {
                "handle": batch["handle"][rows].take(row_ids),
                "n_shingles": sizes,
                "key": sets.values[frequency_order].view(np.int64),
                "left": suffix_sizes,
            }
            yield pa.record_batch(columns).filter(
                100 * suffix_sizes >= similarity.percent * sizes
            )

"""Near-duplicate embedding detection, using binary codes to prune pairs before exact comparison.

1. Identical vectors are deduplicated into one point, and each point is encoded once.
2. In each LSH band, the signs of random projections assign a point to a cell. The numbers of bands
   and cells scale with the data, so cells stay small and a similar pair very likely shares one.
3. Only the codes are shuffled to the cells. Their similarity estimates and confidence bounds prune
   nearly all pairs, and each pair is considered only in the first band where it collides.
4. Full vectors are fetched for the remaining candidates and verified by double-precision cosine.

All points within half the threshold angle of a centroid are linked to each other. Large groups of
near duplicates are detected as such cliques, whose pairs are counted without being enumerated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exists,
    forall,
    lit,
    lpad,
    posexplode,
    size,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tierline.llm.arrays import (
    label_connected_components,
    pack_bits,
    mix64,
    to_list_array,
    to_matrix,
    unpack_bits,
)
from tierline.llm.binary_codes import Quantizer, may_reach_threshold, normalize_rows
from tierline.llm.frames import among
from tierline.llm.tiles import TILE_COLUMNS, assign_tiles
from tierline.operators.components import connected_components
from tierline.operators.skew import salted_join
from tierline.scratch import materialize

_SIDES = ("left", "right")
_POINT_COLUMNS = ("digest", "vec_id", "copies", "scope", "dimension")
_ROWS_PER_BATCH = 1024
_SAMPLES_PER_CLIQUE = 4
_CODES_SCHEMA = (
    "digest binary, vec_id bigint, copies bigint, scope bigint, dimension int, clan int, "
    "cells array<int>, left_code binary, left_factor double, right_code binary, right_factor double"
)
_CANDIDATES_SCHEMA = (
    "bucket bigint, low_block bigint, high_block bigint, "
    "digest binary, seat bigint, partners binary"
)


@dataclass(frozen=True)
class CosineSimilarityConfig:
    """Similarity threshold and recall settings for linking vectors.

    LSH banding and confidence-bound pruning each miss a link with probability at most
    ``miss_probability``. ``cell_points`` is the target cell size, and ``sample_rows`` caps the
    sample used to find clique centroids; these two affect performance but not the links.
    """

    cosine: float = 0.98
    miss_probability: float = 1e-7
    cell_points: int = 256
    sample_rows: int = 2048

    def __post_init__(self) -> None:
        if not 0 < self.cosine < 1:
            raise ValueError("cosine must lie between 0 and 1")


def group_similar_embeddings(
    vectors: DataFrame,
    within: str | None = None,
    config: CosineSimilarityConfig = CosineSimilarityConfig(),
) -> DataFrame:
    """Group (``vec_id``, ``embedding``) rows into connected components by cosine similarity.

    Rows are compared only if their vectors have the same dimension and, if ``within`` is set, they
    have the same non-null value in that column. The result has one row per input row: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the group's minimum id) and ``kept``.

    Rows with a null id, or whose vector is null, empty, zero or has a null or non-finite element,
    have no links and are kept. Duplicate rows are linked like any other identical vectors, and
    rows with the same id belong to the same group. Other columns are ignored.
    """
    label = lit("") if within is None else col(within).cast("string")
    rows = vectors.select(
        col("vec_id").cast("bigint"), "embedding", label.alias("label")
    )
    rows = materialize(
        rows.withColumn("digest", when(_is_comparable(), _hash_embedding()))
    )
    points = materialize(
        rows.where("digest IS NOT NULL")
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
        .withColumn("dimension", size("embedding"))
        .withColumn("scope", xxhash64("label", "dimension"))
    )
    index = _Index.of(points, config)
    codes = materialize(
        points.mapInArrow(partial(_encode_batches, index), _CODES_SCHEMA)
    )
    similarity_links = materialize(
        _find_clique_links(codes).unionByName(_find_cell_links(points, codes, index))
    )

    duplicate_links = points.select(
        "digest", (col("copies") - 1).alias("links"), col("vec_id").alias("original")
    )
    link_counts = materialize(
        duplicate_links.unionByName(
            similarity_links.select("digest", "links"), allowMissingColumns=True
        )
        .groupBy("digest")
        .agg(F.sum("links").alias("n_links"), F.min("original").alias("original"))
        .where("n_links > 0")
    )
    rows_with_counts = materialize(
        salted_join(rows.select("vec_id", "digest"), link_counts, ["digest"], "left")
    )
    edges = rows_with_counts.select("vec_id", "original").union(
        similarity_links.select("vec_id", "root")
    )
    component_id = coalesce("component", "vec_id")
    components = connected_components(edges).toDF("vec_id", "component")
    return salted_join(rows_with_counts, components, ["vec_id"], "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return has_id_and_label & is_finite & exists("embedding", lambda x: x != 0)


def _hash_embedding() -> Column:
    hex_hashes = (F.hex(xxhash64(lit(seed), "label", "embedding")) for seed in range(2))
    return unhex(concat(*(lpad(hex_hash, 16, "0") for hex_hash in hex_hashes)))


@dataclass(frozen=True)
class _Index:
    """State shared by all tasks to encode and compare points. ``centres`` is keyed by scope."""

    closeness: CosineSimilarityConfig
    cells: int
    bands: int
    band_bits: int
    centres: dict[int, list[tuple[int, np.ndarray]]]
    _quantizers: dict = field(default_factory=dict)

    @classmethod
    def of(cls, points: DataFrame, config: CosineSimilarityConfig) -> "_Index":
        num_points = points.count()
        num_cells = max(1, math.ceil(num_points / config.cell_points))
        band_bits = (num_cells - 1).bit_length()
        band_miss_prob = 1 - (1 - math.acos(config.cosine) / math.pi) ** band_bits
        num_bands = (
            math.ceil(math.log(config.miss_probability, band_miss_prob))
            if band_bits
            else 1
        )
        is_sampled = xxhash64("digest") / 2.0**64 + 0.5 <= config.sample_rows / max(
            num_points, 1
        )
        sample = (
            points.where(is_sampled)
            .orderBy("digest")
            .limit(config.sample_rows)
            .toArrow()
        )
        return cls(
            config,
            num_cells,
            num_bands,
            band_bits,
            _find_centroids(sample, config.cosine),
        )

    def quantizer(self, dimension: int, side: str) -> Quantizer:
        if (dimension, side) not in self._quantizers:
            self._quantizers[dimension, side] = Quantizer.of(
                dimension, _SIDES.index(side)
            )
        return self._quantizers[dimension, side]

    def cells_of(self, unit_vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return each point's cell id in each LSH band."""
        shape = (unit_vectors.shape[1], self.bands * self.band_bits)
        signs = unit_vectors @ np.random.default_rng(len(_SIDES)).normal(size=shape) > 0
        signs = signs.reshape(len(unit_vectors), self.bands, self.band_bits)
        band_keys = signs @ (1 << np.arange(self.band_bits)) + scopes[:, None]
        return (mix64(band_keys.view(np.uint64)) % np.uint64(self.cells)).astype(
            np.int32
        )

    def cliques_of(self, unit_vectors: np.ndarray, scopes: np.ndarray) -> pa.Array:
        """Return the id of a centroid within half the threshold angle of each point, or null."""
        clique_ids = np.full(len(unit_vectors), -1, np.int32)
        min_cosine = math.sqrt((1 + self.closeness.cosine) / 2) + 1e-9
        for scope in self.centres.keys() & set(scopes.tolist()):
            rows = np.flatnonzero(scopes == scope)
            for clique_id, centroid in reversed(self.centres[scope]):
                clique_ids[rows[unit_vectors[rows] @ centroid >= min_cosine]] = (
                    clique_id
                )
        return pa.array(clique_ids, mask=clique_ids < 0)


def _find_centroids(
    sample: pa.Table, threshold: float
) -> dict[int, list[tuple[int, np.ndarray]]]:
    """Return (clique id, centroid) pairs for the sample's dense clusters by scope, densest first."""
    centroids, clique_id = {}, 0
    for scope in pc.unique(sample["scope"]).to_pylist():
        unit_vectors = normalize_rows(
            to_matrix(sample["embedding"].filter(pc.equal(sample["scope"], scope)))
        )
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        while (
            cluster := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _SAMPLES_PER_CLIQUE:
            centroid = normalize_rows(unit_vectors[cluster].sum(axis=0, keepdims=True))[
                0
            ]
            centroids.setdefault(scope, []).append((clique_id, centroid))
            adjacency[cluster], adjacency[:, cluster], clique_id = (
                False,
                False,
                clique_id + 1,
            )
    return centroids


def _encode_batches(
    index: _Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension in pc.unique(batch["dimension"]).to_pylist():
            dimension_batch = batch.filter(pc.equal(batch["dimension"], dimension))
            for offset in range(0, len(dimension_batch), _ROWS_PER_BATCH):
                points = dimension_batch.slice(offset, _ROWS_PER_BATCH)
                unit_vectors = normalize_rows(to_matrix(points["embedding"]))
                scopes = points["scope"].to_numpy()
                columns = {name: points[name] for name in _POINT_COLUMNS}
                columns["clan"] = index.cliques_of(unit_vectors, scopes)
                columns["cells"] = to_list_array(index.cells_of(unit_vectors, scopes))
                for side in _SIDES:
                    signs, factors = index.quantizer(dimension, side).encode(
                        unit_vectors
                    )
                    columns |= {
                        f"{side}_code": pack_bits(signs),
                        f"{side}_factor": factors,
                    }
                yield pa.record_batch(columns)


def _find_clique_links(codes: DataFrame) -> DataFrame:
    """Count each member's ``links`` within its clique, with the clique's minimum id as ``root``."""
    members = codes.where("clan IS NOT NULL")
    cliques = members.groupBy("clan").agg(
        F.sum("copies").alias("all"), F.min("vec_id").alias("root")
    )
    link_count = (col("all") - col("copies")).alias("links")
    # Safe to broadcast: there are fewer cliques than sampled rows.
    return members.join(broadcast(cliques), "clan").select(
        "digest", "vec_id", "root", link_count
    )


def _find_cell_links(points: DataFrame, codes: DataFrame, index: _Index) -> DataFrame:
    """Count each point's ``links`` per tile, with the ``root`` of its component in that tile."""

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        return _find_candidates(tile, index)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _find_exact_links(tile, index.closeness.cosine)

    # Bucket ids are collision-free, so each bucket has a single band and vector dimension.
    bucket_offset = (
        col("dimension").cast("bigint") * index.bands + col("band")
    ) * index.cells
    members = (
        codes.drop("vec_id", "copies")
        .select("*", posexplode("cells").alias("band", "cell"))
        .withColumn("cells", F.slice("cells", 1, col("band")))
        .withColumns({"bucket": bucket_offset + col("cell"), "load": lit(1)})
        .drop("band", "cell")
    )
    tiles = assign_tiles(members, "digest", 4 * index.closeness.cell_points).drop(
        "load"
    )
    candidates = materialize(
        tiles.groupBy(*TILE_COLUMNS).applyInArrow(
            find_tile_candidates, _CANDIDATES_SCHEMA
        )
    )
    candidate_points = among(points, col("digest"), candidates.select("digest"))
    return (
        candidates.join(candidate_points, "digest")
        .groupBy(*TILE_COLUMNS)
        .applyInArrow(
            verify_candidates, "digest binary, vec_id bigint, root bigint, links bigint"
        )
    )


def _find_candidates(tile: pa.Table, index: _Index) -> pa.Table:
    """Return the tile's points that are still in a candidate pair after pruning by binary codes.

    ``seat`` is the point's index in the result, and ``partners`` is a bitmask of the higher
    indices it is paired with.
    """
    tile, config = tile.sort_by("digest"), index.closeness
    left, right = (
        index.quantizer(tile["dimension"][0].as_py(), side).reconstruct(
            unpack_bits(tile[f"{side}_code"]), tile[f"{side}_factor"].to_numpy()
        )
        for side in _SIDES
    )
    a, b = np.nonzero(
        may_reach_threshold(left, right, config.cosine, config.miss_probability)
    )
    scope = tile["scope"].to_numpy()
    block = tile["block"].to_numpy()
    clique = tile["clan"].fill_null(-1).to_numpy()
    is_eligible = (
        (a < b) & (scope[a] == scope[b]) & ((clique[a] != clique[b]) | (clique[a] < 0))
    )
    if tile["low_block"][0] != tile["high_block"][0]:
        is_eligible &= block[a] != block[b]
    a, b = a[is_eligible], b[is_eligible]
    for earlier_cell in to_matrix(tile["cells"]).T:
        is_new = earlier_cell[a] != earlier_cell[b]
        a, b = a[is_new], b[is_new]

    row_indices, pair_indices = np.unique([a, b], return_inverse=True)
    pair_mask = np.zeros((len(row_indices), len(row_indices)), bool)
    pair_mask[tuple(pair_indices.reshape(2, -1))] = True
    candidates = tile.select([*TILE_COLUMNS, "digest"]).take(row_indices)
    return candidates.append_column(
        "seat", [np.arange(len(row_indices))]
    ).append_column("partners", pack_bits(pair_mask))


def _find_exact_links(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("seat")
    unit_vectors = normalize_rows(to_matrix(tile["embedding"]))
    label_ids = pc.index_in(tile["label"], pc.unique(tile["label"])).to_numpy()
    adjacency = unpack_bits(tile["partners"])[:, : len(tile)] & (
        label_ids[:, None] == label_ids
    )
    adjacency &= unit_vectors @ unit_vectors.T >= threshold
    adjacency |= adjacency.T
    ids = tile["vec_id"].to_numpy()
    link_counts = adjacency @ tile["copies"].to_numpy()
    columns = {
        "digest": tile["digest"],
        "vec_id": ids,
        "root": ids[label_connected_components(adjacency)],
    }
    return pa.table(columns | {"links": link_counts}).filter(link_counts > 0)

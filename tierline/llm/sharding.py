"""Size-balanced shards, clustered by metadata with a k-d tree. Uses DataFrame functions only.

Each node is split at the byte-weighted median of its widest metadata dimension until every leaf
holds one shard. All nodes of a level are split together. Medians are exact: rows are
range-partitioned on their node's split dimension and a running total of bytes locates the
midpoint, so even a heavily skewed value can be split. The tree is built from hashes and sizes;
the texts are shuffled only once, when they are joined to their shard assignments.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tierline.functions.values import quoted, make_unique_column_name
from tierline.llm.frames import lookup, with_duplicate_index, with_prefix_sum
from tierline.operators.skew import salted_join
from tierline.scratch import materialize

# Duplicate texts stay in one shard unless their total size exceeds this fraction of a shard.
MAX_UNSPLIT_GROUP_SHARE = 0.02
# Up to this many duplicates of a row go to one task. Larger groups are salted to avoid skew.
MAX_PLAIN_REPEATS = 16


def stored_size() -> Column:
    """Return a document's size in a shard: its UTF-8 bytes (0 if null) plus a separator."""
    return zeroifnull(octet_length("text")).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 256 << 20,
    shards: int | None = None,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its zero-based, contiguous ``slot`` within it.

    The shard count is ``shards`` if given, and is otherwise derived from ``target_bytes``. A node
    with an odd number of leaves is split proportionally. Each split is off by at most half a
    document or duplicate group, so a shard can be empty only next to a text larger than a whole
    shard. Numeric ``dimensions`` are ordered by value and others by hash. Widths are relative to
    the whole corpus, and ties for the widest dimension go to the first.

    Null and non-finite metadata sort first. Ties are broken by the other dimensions, then by a
    hash of the text, so the result is deterministic. Every duplicate row gets its own slot, and
    ``doc_id`` may be null.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "give at least one dimension, and a positive size or number of shards"
        )
    row_hash = xxhash64("doc_id", "text", *map(quoted, dimensions))
    salt_col = make_unique_column_name("copy", docs.columns)
    rows = _extract_shard_features(docs, row_hash, dimensions)
    hot_keys = (
        rows.groupBy("row")
        .count()
        .where(col("count") > MAX_PLAIN_REPEATS)
        .select("row")
    )
    if not hot_keys.isEmpty():
        docs, row_hash = with_duplicate_index(
            docs, row_hash, hot_keys, salt_col
        ), xxhash64(row_hash, salt_col)
        rows = _extract_shard_features(docs, row_hash, dimensions)
    total_bytes, *extents = rows.agg(
        zeroifnull(F.sum("bytes")), *_compute_extents(len(dimensions))
    ).first()
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    rows = _assign_atomic_units(rows, MAX_UNSPLIT_GROUP_SHARE * total_bytes / shards)
    units = rows.groupBy("point", "group", "piece").agg(F.sum("bytes").alias("bytes"))
    units = units.withColumns({"shard": lit(0), "leaves": lit(shards)})
    for _ in range((shards - 1).bit_length()):
        units = _split_nodes(materialize(units), extents)

    assigned = salted_join(
        rows, units.select("group", "piece", "shard"), ["group", "piece"]
    )
    assigned = materialize(assigned.select("shard", "group", "row", "repeats"))
    slots = with_prefix_sum(assigned, ["shard"], ["row", "group"], col("repeats"))
    slots = slots.select("group", "row", struct("shard", "before"))

    # With plain columns as keys, the window reuses the join's shuffle of the texts.
    *join_keys, slot_col = (
        make_unique_column_name(stem, docs.columns)
        for stem in ("group", "row", "found")
    )
    duplicate_index = (
        row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys)) - 1
    )
    return (
        docs.withColumns(dict(zip(join_keys, (xxhash64("text"), row_hash))))
        .join(slots.toDF(*join_keys, slot_col), join_keys)
        .withColumns(
            {
                "shard": col(slot_col)["shard"],
                "slot": col(slot_col)["before"] + duplicate_index,
            }
        )
        .drop(*join_keys, slot_col, salt_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Reading a shard's files in filename order returns its rows in slot order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _extract_shard_features(
    docs: DataFrame, row_hash: Column, dimensions: Sequence[str]
) -> DataFrame:
    """Materialize each document's tree inputs: text hash, row hash, ``bytes`` and ``point``."""
    point = array(*(_coordinate(docs, name) for name in dimensions))
    rows = docs.select(xxhash64("text"), row_hash, stored_size(), point)
    return materialize(rows.toDF("group", "row", "bytes", "point"))


def _coordinate(docs: DataFrame, name: str) -> Column:
    value = col(quoted(name))
    if isinstance(docs.schema[name].dataType, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return when(value.isNotNull(), F.hash(value).cast("double"))


def _compute_extents(num_dimensions: int) -> list[Column]:
    coords = (col("point")[axis] for axis in range(num_dimensions))
    return [zeroifnull(F.max(coord) - F.min(coord)) for coord in coords]


def _assign_atomic_units(rows: DataFrame, max_group_bytes: float) -> DataFrame:
    """Deduplicate rows, count their ``repeats``, and assign each to a unit that is never split.

    A unit is a ``group`` of identical texts, or one ``piece`` per row if the group is oversized.
    All rows of a group use its minimum point, so they stay adjacent.
    """
    duplicate_groups = materialize(
        rows.groupBy("group")
        .agg(
            count("*").alias("n"),
            F.sum("bytes").alias("total"),
            F.min("point").alias("least"),
        )
        .where("n > 1")
    )
    piece = when(col("total") > max_group_bytes, col("row")).otherwise(0)
    return materialize(
        lookup(rows, duplicate_groups, ["group"], "left")
        .groupBy(
            "group",
            "row",
            piece.alias("piece"),
            coalesce("least", "point").alias("point"),
        )
        .agg(F.sum("bytes").alias("bytes"), count("*").alias("repeats"))
    )


def _split_nodes(units: DataFrame, extents: Sequence[float]) -> DataFrame:
    """Build the next tree level. A node is keyed by its first ``shard`` and counts its ``leaves``."""
    widths = [
        width / (extent or 1.0)
        for width, extent in zip(_compute_extents(len(extents)), extents)
    ]
    widest_axis = array_position(array(*widths), array_max(array(*widths))) - 1
    nodes = units.groupBy("shard").agg(
        F.sum("bytes").alias("total"), widest_axis.alias("axis")
    )
    projected = lookup(units, materialize(nodes), ["shard"], "inner").withColumn(
        "position", col("point")[col("axis")]
    )
    sort_keys = ["position", "point", "group", "piece"]
    leaves = col("leaves")
    first_shard = col("shard")
    left_leaves = shiftright(leaves, 1)
    is_left = (col("before") + col("bytes") / 2) / col("total") < left_leaves / leaves
    children = {
        "shard": when(is_left, first_shard).otherwise(first_shard + left_leaves),
        "leaves": when(is_left, left_leaves).otherwise(leaves - left_leaves),
    }
    prefix_sums = with_prefix_sum(projected, ["shard"], sort_keys, col("bytes"))
    return prefix_sums.withColumns(children).select(*units.columns)

"""DataFrame helpers for skew-resistant joins, prefix sums and bounded Arrow batches."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tierline.functions.values import make_unique_column_name
from tierline.operators.skew import find_hot_keys, salted_join
from tierline.scratch import materialize
from tierline.session import estimate_size_bytes

# A materialized table within both limits is broadcast, which avoids shuffling document text.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 << 20
# For larger key sets, a Bloom filter of FILTER_WORDS 64-bit words is broadcast instead. Above
# MAX_FILTER_KEYS its false positive rate reaches about 50%, so it is no longer worthwhile.
FILTER_WORDS = 1 << 19
MAX_FILTER_KEYS = 32 * FILTER_WORDS

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about 4 MB, unless the session already sets a size.

    Each batch has several off-heap copies. Spark's default size suits short rows, but uses hundreds
    of megabytes per task with documents. A text larger than the limit is still sent in one piece.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a materialized table, using a broadcast join if it fits and a salted join if not."""
    if _is_broadcastable(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, how)


def _is_broadcastable(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df) <= MAX_BROADCAST_BYTES
        and df.count() <= MAX_BROADCAST_ROWS
    )


def row_key() -> Column:
    """Return a composite key that distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def join_findings(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left join ``findings`` (a ``row_key`` and a value column), adding the value as ``output_col``.

    Heavily duplicated rows are salted across tasks. Hot keys are detected by id alone, which avoids
    reading the text column.
    """
    id_col, key_col = (
        make_unique_column_name(prefix, [*docs.columns, output_col])
        for prefix in ("id", "row")
    )
    keyed_docs = docs.withColumns({id_col: struct("doc_id"), key_col: row_key()})
    keyed_findings = findings.toDF(key_col, output_col).withColumn(
        id_col, col(key_col).dropFields("text_hash")
    )
    hot_keys = find_hot_keys(keyed_docs, [id_col])
    return salted_join(
        keyed_docs, keyed_findings, [id_col, key_col], "left", hot=hot_keys
    ).drop(id_col, key_col)


def among(rows: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Return rows whose key is in the single-column DataFrame ``wanted`` (left semi join)."""
    return _filter_by_keys(rows, key, wanted, "left_semi")


def without(rows: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """Return rows whose key is not in the single-column DataFrame ``unwanted`` (left anti join)."""
    return _filter_by_keys(rows, key, unwanted, "left_anti")


def _filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    key_col = make_unique_column_name("key", rows.columns)
    rows = rows.withColumn(key_col, key)
    cast_key = col(key_col).cast(dict(rows.dtypes)[key_col])
    distinct_keys = materialize(keys.toDF(key_col).select(cast_key).distinct())
    if _is_broadcastable(distinct_keys):
        return rows.join(broadcast(distinct_keys), key_col, how).drop(key_col)
    if distinct_keys.count() > MAX_FILTER_KEYS:
        return salted_join(rows, distinct_keys, [key_col], how).drop(key_col)
    candidates, unmatched = _prefilter_by_keys(rows, distinct_keys, key_col)
    joined = salted_join(candidates, distinct_keys, [key_col], how)
    return (joined if how == "left_semi" else unmatched.union(joined)).drop(key_col)


def _prefilter_by_keys(
    rows: DataFrame, distinct_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows by Bloom filter into (possible matches, non-matches) without shuffling them."""
    hash_col, word_col, bits_col = (
        make_unique_column_name(prefix, rows.columns)
        for prefix in ("draw", "word", "bits")
    )
    word_index = pmod(shiftright(hash_col, 18), lit(FILTER_WORDS))
    bit_positions = (shiftright(hash_col, shift).bitwiseAND(63) for shift in (0, 6, 12))
    key_mask = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ),
    )
    bloom_filter = (
        distinct_keys.withColumn(hash_col, xxhash64(key))
        .groupBy(word_index.alias(word_col))
        .agg(bit_or(key_mask).alias(bits_col))
    )
    hashed = rows.withColumn(hash_col, xxhash64(key))
    probed = hashed.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    might_contain = col(bits_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    return tuple(
        probed.where(condition).drop(hash_col, word_col, bits_col)
        for condition in (might_contain, ~might_contain)
    )


def with_prefix_sum(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` within each key.

    Rows are range-partitioned and summed with a window per partition, then offset by the key's
    total in the preceding partitions. ``order_by`` must have no ties.
    """
    partitioned = rows.repartitionByRange(*keys, *order_by).withColumn(
        "range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give both uses below the same partitions.
    partitioned = materialize(partitioned)
    join_key = struct(*keys, "range")
    preceding = (Window.unboundedPreceding, -1)
    offset_window = (
        Window.partitionBy(*keys or [lit(0)]).orderBy("range").rowsBetween(*preceding)
    )
    local_window = (
        Window.partitionBy(*keys, "range").orderBy(*order_by).rowsBetween(*preceding)
    )
    offsets = (
        partitioned.groupBy(*keys, "range")
        .agg(F.sum(amount).alias("carried"))
        .select(
            join_key.alias("place"),
            F.sum("carried").over(offset_window).alias("carried"),
        )
        .where("carried IS NOT NULL")
    )
    # Only a partition's first key can have an offset, so at most one row per partition is broadcast.
    return (
        partitioned.withColumn("before", F.sum(amount).over(local_window))
        .join(broadcast(offsets), join_key == col("place"), "left")
        .withColumn("before", zeroifnull("before") + zeroifnull("carried"))
        .drop("range", "place", "carried")
    )


def with_duplicate_index(
    docs: DataFrame, key: Column, repeated: DataFrame, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each ``key`` listed in ``repeated``; other rows get 0.

    Duplicates are ordered by a hash of all their columns, so the numbering is deterministic.
    """
    content_hash = xxhash64(struct("*").cast("string"))
    row_id = monotonically_increasing_id()
    duplicates = among(docs, key, repeated).select(
        key, content_hash, row_id, struct("*")
    )
    duplicates = materialize(duplicates.toDF("row", "content", "serial", "doc"))
    numbered = materialize(
        with_prefix_sum(duplicates, ["row"], ["content", "serial"], lit(1))
    )
    non_duplicates = without(docs, key, repeated).withColumn(
        output_col, lit(0).cast("bigint")
    )
    return non_duplicates.union(numbered.select("doc.*", "before"))

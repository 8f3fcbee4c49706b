"""Join optimizations: salting skewed keys, and prefiltering a large table for a small batch."""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tierline.functions.values import quoted, make_unique_column_name
from tierline.scratch import MAX_INLINE_ROWS, materialize
from tierline.session import (
    HOT_KEY_ROWS_CONF,
    get_broadcast_threshold,
    estimate_size_bytes,
    get_threshold,
    get_shuffle_partitions,
)

# Number of hash slots. Hot keys in the same slot share one entry, which bounds the hot key list.
KEY_SLOTS = 1 << 18
# Salts are hash-partitioned, so several per task are needed to balance the load.
SALTS_PER_TASK = 4

# Expected sample count for a key at the threshold, which estimates its size to within about 7%.
_SAMPLED_ROWS_PER_KEY = 200
# Low estimate of a row's size in Parquet, used to rule out hot keys from file sizes alone.
_STORED_BYTES_PER_ROW = 16
# A table is prefiltered by a batch's keys only if it is at least this many times their size.
_MIN_PREFILTER_RATIO = 20
# Maximum on-disk bytes per task for the build side of a hash join, since hash tables cannot spill.
_HASHED_BYTES_PER_TASK = 32 << 20
# Parquet pushdown checks a page for each value of a short IN list, but only for the min/max of a
# longer one. Short lists are also evaluated value by value on every row, so their number is capped.
_SHORT_LIST, _MOST_SHORT_LISTS = 10, 10
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(map<|variant\b)")


@dataclass(frozen=True)
class HotKeys:
    """A table's hot keys, as a mapping from key hash or hash slot to number of salts.

    They only affect partitioning. Treating a regular key as hot because it hashes to one of the
    ``slots`` never changes a result.
    """

    key_types: dict[str, str] = field(default_factory=dict)
    salts: dict[int, int] = field(default_factory=dict)
    slots: frozenset[int] = frozenset()

    def __bool__(self) -> bool:
        return bool(self.salts)

    def is_hot(self) -> Column:
        """Return whether the row's key is hot. The result is never null."""
        if not self:
            return lit(False)
        return self._is_among(list(self.salts))

    def salt(self, columns: Sequence[str]) -> Column:
        """Return the row's salt, which is 0 unless its key is hot.

        The salt depends on the row's values and partition ID, not on row order. This distributes
        even exact duplicates, and a retried task assigns each row the same salt.
        """
        row_hash = xxhash64(spark_partition_id(), *map(quoted, columns))
        return when(self.is_hot(), pmod(row_hash, self._salt_count())).otherwise(0)

    def all_salts(self) -> Column:
        """Return an array of all possible salts for the row's key."""
        return sequence(
            lit(0), when(self.is_hot(), self._salt_count() - 1).otherwise(0)
        )

    def _salt_count(self) -> Column:
        ids_by_count = defaultdict(list)
        for key_id, count in self.salts.items():
            ids_by_count[count].append(key_id)
        cases = (
            when(self._is_among(ids), count) for count, ids in ids_by_count.items()
        )
        return coalesce(*cases, lit(1)).cast("bigint")

    def _is_among(self, key_ids: Sequence[int]) -> Column:
        keys = ", ".join(
            f"try_cast({quoted(k)} AS {dtype})" for k, dtype in self.key_types.items()
        )
        ids_by_expr = {
            f"xxhash64({keys})": [
                key_id for key_id in key_ids if key_id not in self.slots
            ],
            f"pmod(xxhash64({keys}), {KEY_SLOTS})": sorted(
                self.slots.intersection(key_ids)
            ),
        }
        predicates = (
            f"{expr} IN ({'L, '.join(map(str, ids))}L)"
            for expr, ids in ids_by_expr.items()
            if ids
        )
        return F.expr(" OR ".join(predicates))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect keys with more than ``spark.tierline.hotKeyRows`` rows, including null keys.

    This runs a job over a sample of the key columns, so ``df`` should be cheap to compute.
    The job is skipped if the input is small enough for a single task.
    """
    spark = df.sparkSession
    threshold = get_threshold(spark, HOT_KEY_ROWS_CONF)
    if estimate_size_bytes(df) < threshold * _STORED_BYTES_PER_ROW:
        return HotKeys()
    fraction = min(1.0, _SAMPLED_ROWS_PER_KEY / threshold)
    hot_slots = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("key_hash"))
        .count()
        .where(col("count") > threshold * fraction)
        .groupBy(pmod("key_hash", lit(KEY_SLOTS)))
        .agg(F.min("key_hash"), F.count("*"), F.max("count"))
        .collect()
    )
    max_tasks = get_shuffle_partitions(spark)

    def get_salt_count(sampled_rows: int) -> int:
        n_tasks = 2 ** math.ceil(math.log2(sampled_rows / fraction / threshold))
        return SALTS_PER_TASK * min(n_tasks, max_tasks)

    return HotKeys(
        {key: df.schema[key].dataType.simpleString() for key in keys},
        {
            (key_hash if n_keys == 1 else slot): get_salt_count(n_rows)
            for slot, key_hash, n_keys, n_rows in hot_slots
        },
        frozenset(slot for slot, _, n_keys, _ in hot_slots if n_keys > 1),
    )


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> HotKeys:
    """Return the hot keys of ``left``, or none if broadcasting ``right`` avoids the shuffle."""
    if estimate_size_bytes(right) <= get_broadcast_threshold(right.sparkSession):
        return HotKeys()
    return find_hot_keys(left, keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    hot: HotKeys | None = None,
    *,
    unique: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``left`` to distribute them across tasks.

    For a hot key, each ``left`` row gets one salt and each ``right`` row is replicated per salt.
    Other keys are joined as usual. Outer, semi and anti joins preserve ``left``. The two sides must
    share no columns except the join keys. If ``left`` is expensive to compute, pass the ``hot``
    keys of its source table.

    Set ``unique`` if ``right`` has one row per key and therefore partitions evenly. This allows a
    shuffle hash join, which avoids buffering and sorting the rows of ``left``.
    """
    if hot is None:
        hot = find_hot_join_keys(left, right, keys)
    if unique and _should_use_hash_join(left, right):
        right = right.hint("shuffle_hash")
    existing_cols = [*left.columns, *right.columns]
    salt_col = make_unique_column_name("_salt", existing_cols)
    if hot:
        hashable_cols = [
            name
            for name, dtype in left.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        left = left.withColumn(salt_col, hot.salt(hashable_cols))
        right = right.withColumn(salt_col, explode(hot.all_salts()))
        keys = [*keys, salt_col]
    aliases = {
        key: make_unique_column_name(f"_other_{key}", existing_cols) for key in keys
    }
    on = [col(key) == col(alias) for key, alias in aliases.items()]
    if condition is not None:
        on.append(condition)
    return left.join(right.withColumnsRenamed(aliases), on, how).drop(
        salt_col, *aliases.values()
    )


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``table`` whose key appears in ``batch``.

    Small key sets are pushed down to the scan, so Parquet skips non-matching row groups and pages.
    """
    keys = batch.select(key).distinct()
    values = keys.limit(MAX_INLINE_ROWS + 1).toArrow()[key].to_pylist()
    if 0 < len(values) <= _SHORT_LIST * _MOST_SHORT_LISTS:
        chunks = (
            values[i : i + _SHORT_LIST] for i in range(0, len(values), _SHORT_LIST)
        )
        return table.where(reduce(or_, map(col(key).isin, chunks)))
    if len(values) <= MAX_INLINE_ROWS:
        return table.where(col(key).isin(values))
    return salted_join(table, materialize(keys), [key], "left_semi")


def prefilter_for_join(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` for a join with ``batch``. Rows with other keys may remain.

    Spark cannot broadcast the preserved side of an outer join, so even a tiny batch would cause a
    full shuffle of a large table. A semi join avoids that if the batch's keys can be broadcast.
    """
    keys = batch.select(key).distinct()
    threshold = get_broadcast_threshold(table.sparkSession)
    size = estimate_size_bytes(table)
    if size > threshold and estimate_size_bytes(keys) <= min(
        threshold, size // _MIN_PREFILTER_RATIO
    ):
        return table.join(keys, key, "left_semi")
    return table


def _should_use_hash_join(left: DataFrame, right: DataFrame) -> bool:
    """Check that ``right`` is too large to broadcast, is the smaller side, and fits task memory."""
    spark = right.sparkSession
    max_bytes = _HASHED_BYTES_PER_TASK * get_shuffle_partitions(spark)
    return (
        get_broadcast_threshold(spark)
        < estimate_size_bytes(right)
        <= min(max_bytes, estimate_size_bytes(left))
    )

"""Deduplication and top-N per group. Rows are reduced map-side, so groups can be of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tierline.functions.values import quoted


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the last row per key by ``order_by``. Nulls sort first; other columns break ties."""
    value_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    if not value_cols:
        return df.distinct()
    last_row = expr(f"max(struct({', '.join(map(quoted, value_cols))})) AS _last")
    columns = (
        quoted(name) if name in keys else f"_last.{quoted(name)}" for name in df.columns
    )
    return df.groupBy(*keys).agg(last_row).selectExpr(*columns)


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, ranked from 1 in ``rank_col``.

    Spark applies the limit before the shuffle if it is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which defaults to 1,000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)

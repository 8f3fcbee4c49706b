"""Partition the pairwise comparisons within a bucket into tiles that each fit in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tierline.llm.frames import lookup
from tierline.scratch import materialize

TILE_COLUMNS = ("bucket", "low_block", "high_block")


def assign_tiles(members: DataFrame, id_col: str, block_load: int) -> DataFrame:
    """Replicate each member of a ``bucket`` to every tile in which it must be compared.

    ``members`` has a ``load`` and a ``clan`` (cluster ID). Members of one cluster are already known
    to match, and a null ``clan`` marks a singleton. A bucket is split into blocks of about
    ``block_load``, and a tile is one block or a pair of blocks. Two members of different clusters
    are compared in exactly one tile, provided two-block tiles only compare across their blocks.

    The largest cluster in an oversized bucket gets dedicated blocks that are not paired with each
    other, so the cost of a huge duplicate group is linear in its size rather than quadratic.
    The result has the input columns, ``block``, and the columns in ``TILE_COLUMNS``.
    """
    has_cluster = col("clan").isNotNull()
    bucket_stats = (
        members.groupBy("bucket", "clan")
        .agg(F.sum("load").alias("load"), count("*").alias("members"))
        .groupBy("bucket")
        .agg(
            F.sum("load").alias("total"),
            F.sum(when(has_cluster, 1).otherwise(col("members"))).alias("parties"),
            F.max(when(has_cluster, struct("load", "clan"))).alias("largest"),
        )
        .where("parties > 1")
    )
    main_cluster = when(col("total") > block_load, col("largest"))
    main_load = zeroifnull(main_cluster["load"])
    layout = bucket_stats.select(
        "bucket",
        main_cluster["clan"].alias("main_clan"),
        ceil(main_load / block_load).alias("main_blocks"),
        ceil((col("total") - main_load) / block_load).alias("other_blocks"),
    )

    n_other = col("other_blocks")
    n_main = col("main_blocks")
    id_hash = xxhash64(id_col)
    in_main = col("clan") == col("main_clan")
    block = when(in_main, n_other + pmod(id_hash, n_main)).otherwise(
        pmod(id_hash, n_other)
    )
    last_paired_block = when(in_main, n_other).otherwise(n_other + n_main) - 1
    return (
        lookup(members, materialize(layout), ["bucket"], "inner")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), last_paired_block)))
        .select(
            *members.columns,
            "block",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
        )
    )

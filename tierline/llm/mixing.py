"""Source mixing to target weights by Pareto order sampling, using only DataFrame functions.

A source whose target is 1.4 times its size contributes one copy of every document, plus a sample
for the remaining 0.4. For that sample, a document with inclusion probability ``p`` and a uniform
draw ``u`` gets the rank ``(u / (1 - u)) / (p / (1 - p))``, and the lowest ranks are selected
(Rosén, 1997). The sample size is fixed in advance, in the same unit as the targets, so each source
ends up within half a document of its target instead of varying randomly around it.

Sampling reduces to one rank cutoff per source, so the texts are joined only to a small plan table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tierline.functions.values import make_unique_column_name
from tierline.llm.frames import lookup, with_duplicate_index, with_prefix_sum
from tierline.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for the sampling budget and document priorities.

    The total target is ``budget`` times the corpus size. Each source is capped at ``max_copies``
    times its own size, and any excess is redistributed to the others by weight. ``size`` and
    ``priority`` are document column names. By default, size is the word count and priority grows
    with its logarithm, so short fragments are the least likely to be repeated. If every size is 1,
    the sample has a fixed number of documents.
    """

    budget: float = 1.0
    max_copies: int = 2
    size: str | None = None
    priority: str | None = None
    seed: int = 0


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = materialize(
        docs.select("source", isnull("source").alias("last")).distinct()
    )
    weight = lit(list(map(float, weight_cycle)))[col("before") % len(weight_cycle)]
    indexed_df = with_prefix_sum(sources_df, [], ["last", "source"], lit(1))
    return indexed_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add per-row ``size`` and ``copies``, and per-source ``source_size`` and ``target`` columns.

    ``weights_df`` has the columns ``source`` and ``weight``. Null is treated as a regular source.
    Sources without a positive weight get no copies, and multiple weights for a source are summed.
    A null or negative size or priority is treated as 0; such rows are never sampled and get only
    their source's full copies. Random draws are hashes of the seed, ``doc_id`` and text, so they
    are deterministic across reruns and task retries. Duplicate rows are indexed so that each gets
    an independent draw. The output has one row per input row.
    """
    decision_col = make_unique_column_name("decision", docs.columns)
    outputs = {
        field: col(decision_col)[field]
        for field in ("size", "source_size", "target", "copies")
    }
    return (
        _with_sampling_decisions(docs, weights_df, config, decision_col)
        .withColumns(outputs)
        .drop(decision_col)
    )


def mix_sources(
    docs: DataFrame, weights_df: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Emit each row as many times as ``plan_mix`` specifies, keeping only the input columns."""
    decision_col = make_unique_column_name("decision", docs.columns)
    exploded_copies = explode(
        array_repeat(lit(0), col(decision_col)["copies"].cast("int"))
    )
    return (
        _with_sampling_decisions(docs, weights_df, config, decision_col)
        .withColumn(decision_col, exploded_copies)
        .drop(decision_col)
    )


def _with_sampling_decisions(
    docs: DataFrame, weights_df: DataFrame, config: MixConfig, output_col: str
) -> DataFrame:
    key_col, inputs_col, plan_col, dup_index_col = (
        make_unique_column_name(s, docs.columns) for s in ("key", "lot", "plan", "copy")
    )
    row_hash = xxhash64(lit(config.seed), "doc_id", "text")
    # Wrap the source in a struct to make the join key null-safe.
    keyed_df = docs.withColumn(key_col, struct("source"))
    prepared_df = _with_sampling_inputs(keyed_df, row_hash, config, inputs_col)
    inputs_df = materialize(
        prepared_df.select(key_col, inputs_col, row_hash).toDF("key", "lot", "row")
    )
    duplicates_df = inputs_df.groupBy("row").count().where("count > 1").select("row")
    if not duplicates_df.isEmpty():
        unique_hash = when(
            col(dup_index_col) > 0, xxhash64(row_hash, dup_index_col)
        ).otherwise(row_hash)
        prepared_df = _with_sampling_inputs(
            with_duplicate_index(keyed_df, row_hash, duplicates_df, dup_index_col),
            unique_hash,
            config,
            inputs_col,
        ).drop(dup_index_col)
        inputs_df = materialize(
            prepared_df.select(key_col, inputs_col).toDF("key", "lot")
        )

    plans_df = _with_rank_cutoffs(
        inputs_df, _allocate_budget(inputs_df, weights_df, config)
    ).toDF(key_col, plan_col)
    is_sampled = coalesce(
        _sampling_rank(col(inputs_col), col(plan_col)) <= col(plan_col)["cut"],
        lit(False),
    )
    decision = struct(
        col(inputs_col)["size"].alias("size"),
        col(plan_col)["source_size"].alias("source_size"),
        col(plan_col)["target"].alias("target"),
        (col(plan_col)["whole"] + is_sampled.cast("int")).alias("copies"),
    )
    return (
        lookup(prepared_df, plans_df, [key_col], "left")
        .withColumn(output_col, decision)
        .drop(key_col, inputs_col, plan_col)
    )


def _with_sampling_inputs(
    docs: DataFrame, row_hash: Column, config: MixConfig, output_col: str
) -> DataFrame:
    """Add a struct of ``size``, ``priority`` and a uniform ``draw`` from the 64-bit row hash."""
    word_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    size = greatest(col(config.size) if config.size else word_count, lit(0)).cast(
        "bigint"
    )
    priority = (
        nanvl(col(config.priority).cast("double"), lit(0.0))
        if config.priority
        else None
    )
    inputs = struct(
        col(output_col).alias("size"),
        greatest(priority if config.priority else log1p(output_col), lit(0.0)).alias(
            "priority"
        ),
        ((shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52).alias("draw"),
    )
    return docs.withColumn(output_col, size).withColumn(output_col, inputs)


def _allocate_budget(
    inputs_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Build each source's ``plan``: target, full copies (``whole``) and sample size (``rest``)."""
    source_weights_df = weights_df.groupBy(struct("source").alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    size = col("source_size")
    weight = col("weight")
    weighted_size = expr("lot.size * lot.priority")
    sources_df = materialize(
        inputs_df.groupBy("key")
        .agg(F.sum("lot.size").alias("source_size"), F.sum(weighted_size).alias("mass"))
        .join(source_weights_df, "key", "left")
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    target = least(
        weight * _compute_target_per_weight(sources_df, config),
        (config.max_copies * size).cast("double"),
    )
    full_copies = zeroifnull(floor(try_divide(target, size)))
    remainder = target - full_copies * size
    plan = struct(
        size,
        "mass",
        target.alias("target"),
        full_copies.alias("whole"),
        remainder.alias("rest"),
    )
    return sources_df.select("key", plan.alias("plan"))


def _compute_target_per_weight(sources_df: DataFrame, config: MixConfig) -> float:
    """Compute the target per unit weight by water-filling, reallocating capped sources' excess."""
    cap = config.max_copies * col("source_size")
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        remaining_budget = config.budget * F.sum("source_size") - zeroifnull(
            F.sum(when(is_capped, cap))
        )
        next_level_row = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_level_row[0] is None or next_level_row[0] <= level:
            return level
        level = next_level_row[0]


def _sampling_rank(inputs: Column, plan: Column) -> Column:
    """Return draw odds divided by inclusion odds: 0 if always sampled, null if never sampled."""
    inclusion_prob = try_divide(plan["rest"] * inputs["priority"], plan["mass"])
    scaled_odds = (
        inputs["draw"] / (1 - inputs["draw"]) * greatest(1 - inclusion_prob, lit(0.0))
    )
    return when(
        (inclusion_prob > 0) & (inputs["size"] > 0), scaled_odds / inclusion_prob
    )


def _with_rank_cutoffs(inputs_df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Add ``cut`` to each plan: the rank cutoff that brings the sample size closest to ``rest``."""
    ranks_df = materialize(
        lookup(inputs_df, plans_df, ["key"], "inner")
        .select(
            "key",
            "plan.rest",
            "lot.size",
            _sampling_rank(col("lot"), col("plan")).alias("rank"),
        )
        .where("rank IS NOT NULL")
        .groupBy("key", "rest", "rank")
        .agg(F.sum("size").alias("size"))
    )
    cutoffs_df = (
        with_prefix_sum(ranks_df, ["key"], ["rank"], col("size"))
        .where("before + size / 2 <= rest")
        .groupBy("key")
        .agg(F.max("rank").alias("cut"))
    )
    plan = col("plan").withField("cut", col("cut")).alias("plan")
    return materialize(plans_df.join(cutoffs_df, "key", "left").select("key", plan))

"""Tests that source mixing meets per-source targets using full copies and Pareto sampling."""

from collections import Counter
from random import Random

import pytest

from tests.helpers import to_multiset, create_df, settings
from tests.llm import corpus
from tierline.llm import jobs
from tierline.llm.mixing import (
    MixConfig,
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
)

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_near_targets(rows):
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        deviation = (
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        )
        assert abs(deviation) <= max(row.size for row in source_rows) / 2 + 1e-6
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


def test_redistributes_budget_from_capped_sources_iteratively(spark):
    doc_counts = {"a": 10, "b": 25, "c": 65, None: 100}
    rows = [
        (n, "w " * 10, source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 5.0), ("b", 1.0), ("c", 2.0), (None, 1.0), (None, 1.0)],
    )
    mix_plan = plan_mix(
        create_df(spark, SOURCE_DOCS_SCHEMA, rows), weights, MixConfig(budget=1.5)
    ).collect()
    targets = {row.source: row.target for row in mix_plan}
    assert targets == {"a": 200, "b": 500, "c": 1150, None: 1150}
    assert_near_targets(mix_plan)


def test_mix_is_independent_of_partitioning(spark):
    rng = Random(7)
    rows = [(n, "w " * rng.randrange(60), rng.choice("aaab")) for n in range(2_000)]
    docs = create_df(spark, SOURCE_DOCS_SCHEMA, rows)
    weights = create_df(spark, WEIGHTS_SCHEMA, [("a", 3.0), ("b", 2.0)])
    mix_plan = plan_mix(docs, weights).collect()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed = mix_sources(docs.repartition(5), weights).collect()
    assert to_multiset(mixed) == +Counter({row[:3]: row.copies for row in mix_plan})
    assert_near_targets(mix_plan)


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "'a' AS source",
        "1 AS one",
        "1 + id % 4 AS quality",
    )
    config = MixConfig(budget=1.25, size="one", priority="quality")
    mix_plan = plan_mix(docs, create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)]), config)
    copies = dict(mix_plan.groupBy("quality").sum("copies").collect())
    assert sum(copies.values()) == 25_000
    rates = [copies[quality] / 5_000 for quality in (1, 2, 3, 4)]
    assert rates == pytest.approx([1.1, 1.2, 1.3, 1.4], abs=0.02)


def test_heavily_duplicated_rows_are_sampled_individually(spark, either_size):
    rows = [(None, "the same words", "a")] * 900 + [
        (n, f"own words {n}", "a") for n in range(300)
    ]
    docs = create_df(spark, SOURCE_DOCS_SCHEMA, rows)
    weights = create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)])
    mix_plan = plan_mix(
        corpus.with_conflicting_columns(docs), weights, MixConfig(budget=1.5)
    ).collect()
    assert_near_targets(mix_plan)
    corpus.assert_conflicting_columns_preserved(mix_plan)
    assert sum(row.copies for row in mix_plan if row.doc_id is None) == pytest.approx(
        1_350, abs=30
    )
    mixed = mix_sources(docs.repartition(5), weights, MixConfig(budget=1.5))
    assert mixed.columns == docs.columns
    assert to_multiset(mixed.collect()) == to_multiset(
        row[:3] for row in mix_plan for _ in range(row.copies)
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs = create_df(
        spark, "source string", [(s,) for s in ["é", None, "b", "B", "a", "a"]]
    )
    weights = dict(assign_round_robin_weights(docs, [3, 1, 2]).collect())
    assert weights == {"B": 3, "a": 1, "b": 2, "é": 3, None: 1}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (3, "x\ty", "a"),
        (3, "x\ty", "a"),
        (None, "x", None),
    ]
    docs = corpus.with_conflicting_columns(
        create_df(spark, SOURCE_DOCS_SCHEMA, [*rows, (4, "w " * 300_000, "unweighted")])
    )
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 1.0), ("empty", 1.0), (None, 1.0), ("absent", 9.0)],
    )
    mix_plan = plan_mix(docs.withColumn("size", docs.text), weights).collect()
    included = [(1, 0, 8, 2), (3, 2, 8, 2), (3, 2, 8, 2), (None, 1, 2, 2)]
    excluded = [(2, 0, 0, 0), (4, 300_000, 0, 0)]
    assert to_multiset(
        (r.doc_id, r.size, r.target, r.copies) for r in mix_plan
    ) == to_multiset(included + excluded)
    corpus.assert_conflicting_columns_preserved(mix_plan)
    assert mix_sources(docs.limit(0), weights).isEmpty()


def test_source_mix_job_allocates_150_percent_of_corpus_size(spark, small_book):
    docs = jobs.read_table(spark, small_book, "documents")
    rows = jobs.source_mix(spark, small_book).join(docs, "doc_id", "full").collect()
    assert all(row.size == len(row.text.split()) for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in rows))
    assert_near_targets(rows)

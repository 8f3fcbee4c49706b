"""Test that the shared join helpers return complete results and spread hot keys across tasks."""

import pytest
from pyspark.sql.functions import col, length, spark_partition_id

from tests.helpers import to_multiset, create_df, settings
from tests.llm import corpus
from tierline.llm import frames

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_join_findings_spreads_hot_key_across_partitions(spark, as_if_huge):
    rows = [(None, "the same")] * 400 + [
        (None, None),
        (1, "a"),
        (1, "bb"),
        (2, "no finding"),
    ]
    docs = corpus.with_conflicting_columns(
        create_df(spark, corpus.DOCS_SCHEMA, rows).repartition(8)
    )
    findings = docs.where("text != 'no finding'").select(
        frames.row_key(), length("text")
    )
    with settings(spark, NO_COALESCE_CONF):
        joined_df = frames.join_findings(docs, findings.distinct(), "length")
        actual = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = [(None, 8)] * 400 + [(None, None), (1, 1), (1, 2), (2, None)]
    assert to_multiset((row.doc_id, row.length) for row in actual) == to_multiset(
        expected
    )
    assert len({row.task for row in actual if row.text == "the same"}) > 1
    assert joined_df.columns == [*docs.columns, "length"]
    corpus.assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    "bounds",
    [
        {},
        {"MAX_BROADCAST_ROWS": -1, "FILTER_WORDS": 2},
        {"MAX_BROADCAST_ROWS": -1, "MAX_FILTER_KEYS": -1},
    ],
    ids=["broadcast", "crowded_filter", "shuffled"],
)
def test_semi_and_anti_joins_match_across_strategies(
    spark, as_if_huge, monkeypatch, bounds
):
    for name, limit in bounds.items():
        monkeypatch.setattr(frames, name, limit)
    ids = [*range(300), *[5, 6, None] * 50]
    lookup_ids = [*range(0, 400, 5), 5, None]
    df = corpus.with_conflicting_columns(
        create_df(spark, "doc_id int", [(n,) for n in ids])
    )
    keys_df = create_df(spark, "wanted bigint", [(n,) for n in lookup_ids])
    for join, keeps_matches in ((frames.among, True), (frames.without, False)):
        result_df = join(df, col("doc_id"), keys_df)
        expected = [
            (n,) for n in ids if (n is not None and n in lookup_ids) == keeps_matches
        ]
        assert result_df.dtypes == df.dtypes
        assert to_multiset(result_df.select("doc_id").collect()) == to_multiset(
            expected
        )


def test_prefilter_prunes_most_rows_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(frames, "FILTER_WORDS", 256)
    candidates_df, _ = frames._prefilter_by_keys(
        spark.range(100_000), spark.range(1_000), "id"
    )
    assert 1_000 <= candidates_df.count() < 3_000

"""Tests that each corpus pipeline stage transforms the output of the previous stage."""

import pytest

import corpus_pipeline
from tests.helpers import to_multiset, create_df
from tests.llm import corpus
from tierline.llm import frames
from tierline.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ALPHABETS = {"aa": "aeikltmn", "bb": "oubdrsvz"}
BENCHMARK_ITEM = corpus.generate_text(20, "item", ALPHABETS["aa"])


def make_document(doc_id, text, lang="aa", source="web"):
    return doc_id, text, lang, source, len(text) if text else None


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_items = create_df(
        spark, "item_id bigint, text string", [(0, BENCHMARK_ITEM)]
    )
    benchmark_items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    "broadcast_rows", [frames.MAX_BROADCAST_ROWS, -1], ids=["small", "huge"]
)
def test_each_stage_produces_expected_rows(
    spark, folder, monkeypatch, as_if_huge, broadcast_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    clean = [
        make_document(
            n,
            corpus.generate_text(80, n, ALPHABETS[lang]),
            lang,
            ("web", "web", "books", None)[n % 4],
        )
        for n, lang in enumerate(["aa", "bb", "aa"] * 20)
    ]
    clean += [
        make_document(60, corpus.generate_text(30_000, 60, ALPHABETS["bb"]), None)
    ]
    non_alphabetic = [
        make_document(70, None),
        make_document(71, ""),
        make_document(72, "1 2 3"),
    ]
    duplicates = [
        clean[0],
        make_document(80, clean[0][1]),
        make_document(81, clean[0][1] + " alt"),
    ]
    contaminated = [
        make_document(
            90, f"{corpus.generate_text(300, 90, ALPHABETS['aa'])} {BENCHMARK_ITEM}"
        )
    ]
    docs = corpus.with_conflicting_columns(
        create_df(
            spark, DOCUMENTS_SCHEMA, clean + non_alphabetic + duplicates + contaminated
        )
    )

    input_dtypes, stage_outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder))
        stage_outputs[name] = to_multiset(row[:5] for row in docs.collect())
    assert stage_outputs["language_id"] == to_multiset(
        clean + duplicates + contaminated
    )
    assert stage_outputs["near_dedup"] == to_multiset(clean + contaminated)
    assert stage_outputs["decontamination"] == to_multiset(clean)
    assert set(stage_outputs["source_mix"]) == set(clean)
    assert all(
        count == 2
        for row, count in stage_outputs["source_mix"].items()
        if row[3] != "web"
    )
    assert stage_outputs["sharding"] == stage_outputs["source_mix"]
    assert docs.select("shard", "slot").distinct().count() == docs.count()
    corpus.assert_conflicting_columns_preserved(docs.collect())


def test_handles_empty_corpus(spark, folder):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.isEmpty() and result.columns[-2:] == ["shard", "slot"]

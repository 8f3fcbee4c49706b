"""Test language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest

from tests.helpers import to_multiset, create_df, get_physical_plan
from tests.llm import corpus
from tierline.llm import jobs
from tierline.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from tierline.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tierline.llm.ngrams import count_ngrams

LABELLED_SCHEMA = "text string, lang string"
ALPHABETS = {"aa": "aeikltmn", "bb": "aoukrstn", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (corpus.generate_text(5 + i % 40, i, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for i in range(120)
    ]
    edge_cases = [
        (None, "aa"),
        ("", "aa"),
        ("123", "digits"),
        ("unlabelled", None),
        *rows[:1] * 200,
    ]
    return create_df(spark, LABELLED_SCHEMA, rows + edge_cases)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, TrainingConfig(sample_rows=240))


def test_predicts_language_of_unseen_texts(spark, model):
    rows = [
        (corpus.generate_text(6, -n, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(999)
    ]
    predictions = identify_languages(
        create_df(spark, LABELLED_SCHEMA, rows[::7]), model
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_filter_evaluates_udf_once_without_shuffle(spark, model, capsys):
    plan = get_physical_plan(
        filter_by_language(corpus.documents(spark, ["a text"]), model), capsys
    )
    assert plan.count("predict(") == 1 and "Exchange" not in plan


def test_model_is_independent_of_partitioning(labelled, model):
    retrained = fit_language_model(
        labelled.repartition(3), TrainingConfig(sample_rows=240)
    )
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    long_text = corpus.generate_text(30_000, 1, ALPHABETS["aa"]) + corpus.generate_text(
        5, 1, "z"
    )
    padded_text = "a " * 300_000 + corpus.generate_text(30_000, 2, ALPHABETS["cc"])
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 €"),
        (3, long_text),
        (3, long_text),
        (None, padded_text),
    ]
    docs = corpus.with_conflicting_columns(create_df(spark, corpus.DOCS_SCHEMA, rows))
    predictions = identify_languages(
        docs.withColumn("score", docs.text), model
    ).collect()
    expected = [(0, "und"), (1, "und"), (2, "und"), (3, "aa"), (3, "aa"), (None, "cc")]
    assert to_multiset(
        (row.doc_id, row.lang_pred) for row in predictions
    ) == to_multiset(expected)
    assert all((row.score == 0) == (row.lang_pred == "und") for row in predictions)
    filtered_df = filter_by_language(docs, model, languages=["aa"])
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [3, 3]
    corpus.assert_conflicting_columns_preserved(predictions)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("hello", "en")], ("en", 1.0))]
)
def test_model_supports_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(create_df(spark, LABELLED_SCHEMA, rows))
    docs = corpus.documents(spark, ["hi"])
    assert identify_languages(docs, model).first()[2:] == expected
    assert filter_by_language(docs, model).count() == 1
    assert identify_languages(docs.limit(0), model).isEmpty()


def test_long_text_ngram_counts_are_complete_and_batch_independent():
    text = corpus.generate_text(100_000, 3).encode()
    single = count_ngrams([text], 3)
    batched = count_ngrams([b"before", text, b"", b"after"], 3)
    assert single.values.sum() == 3 * (len(text) + 2)
    assert np.array_equal(batched.features[batched.rows == 1], single.features)
    assert np.array_equal(batched.values[batched.rows == 1], single.values)


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(l1=3.0)
    state = np.zeros((2, 20, 2))
    for _ in range(50):
        labels = rng.integers(2, size=32)
        inputs = rng.normal(scale=0.1, size=(32, 20))
        inputs[:, 0] = 2 * labels - 1
        optimizer.learn(state, np.arange(20), inputs, labels)
    assert optimizer.weights(state).any(axis=1).tolist() == [True] + [False] * 19


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=2, size=(5_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5_000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


def test_job_is_accurate_on_held_out_documents(spark, small_book):
    docs = jobs.read_table(spark, small_book, "documents")
    predictions = jobs.language_id(spark, small_book).join(docs, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert len(predictions) == docs.count() and len(is_correct) > len(predictions) / 6
    assert np.mean(is_correct) >= 0.95

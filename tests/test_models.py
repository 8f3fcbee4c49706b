"""Tests that the models match or beat a baseline on holdout data, with no future data leakage."""

from datetime import date

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from tests.awkward import generate_edge_case_tables
from tests.helpers import at, create_df, run_sql, write_tables
from tierline.operators.scorecard import Scorecard
from tierline.plans import models
from tierline.plans.book import TIERS, Book
from tierline.plans.facts import attribution_fallback
from tierline.statements import load_statement


def query_to_pandas(source_dir, sql):
    columns, rows = run_sql(source_dir, sql)
    return pd.DataFrame(rows, columns=columns).set_index("id")


def loans(source_dir, comparison_op):
    columns = "loan_id AS id, origination_label AS tier, (status = 'defaulted') IS TRUE AS outcome"
    date_filter = f"origination_date {comparison_op} DATE '2024-07-01'"
    return query_to_pandas(
        source_dir,
        f"SELECT {columns} FROM ({load_statement('loan_versions')}) WHERE {date_filter}",
    )


def get_downgrade_candidates(source_dir, as_of_date):
    sql = f"""
        SELECT customer_id AS id, risk_tier AS tier, EXISTS (
            FROM customer_versions later
            WHERE later.customer_id = v.customer_id AND later.risk_tier = 'High-Risk'
                AND later.valid_from::DATE - v.day BETWEEN 1 AND 182
        ) AS outcome
        FROM ({load_statement("month_end_versions")}) v
        WHERE day = DATE '{as_of_date}' AND risk_tier IN ('Standard', 'Premium')"""
    return query_to_pandas(source_dir, sql)


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def collect_probabilities(predictions_df):
    return pd.Series(
        {key: probability for key, _, probability in predictions_df.collect()},
        dtype=float,
    )


def assert_no_worse_than_tier_rates(predictions_df, train_pdf, holdout_pdf):
    model_scores = collect_probabilities(predictions_df)
    assert sorted(model_scores.index) == sorted(holdout_pdf.index)
    assert model_scores.between(0, 1).all()
    baseline_scores = holdout_pdf.tier.map(train_pdf.groupby("tier").outcome.mean())
    baseline_scores = baseline_scores.fillna(train_pdf.outcome.mean())
    model_auc, baseline_auc = (
        compute_roc_auc(s, holdout_pdf.outcome) for s in (model_scores, baseline_scores)
    )
    assert model_auc >= baseline_auc - 0.01
    assert model_scores.mean() == pytest.approx(baseline_scores.mean(), abs=0.03)


def test_default_model_meets_baseline_on_later_loans(spark, large_book):
    predictions_df = models.default_model(spark, large_book)
    assert_no_worse_than_tier_rates(
        predictions_df, loans(large_book, "<"), loans(large_book, ">=")
    )


def test_downgrade_model_meets_baseline_six_months_later(spark, large_book):
    splits = (
        get_downgrade_candidates(large_book, day)
        for day in ("2023-12-31", "2024-06-30")
    )
    assert_no_worse_than_tier_rates(models.downgrade_model(spark, large_book), *splits)


def test_tier_model_beats_majority_class_on_holdout_customers(spark, large_book):
    features_df = models.build_loan_tier_features(Book(spark, large_book))
    is_holdout = xxhash64("customer_id") % 2 == 0
    scorecard = models.fit_tier_model(features_df.where(~is_holdout))
    holdout_df = features_df.where(is_holdout & col("true_tier").isin(*TIERS))
    predictions_pdf = models.predict_tier(holdout_df, scorecard)[
        "true_tier", "likely_tier"
    ].toPandas()
    accuracy = (predictions_pdf.likely_tier == predictions_pdf.true_tier).mean()
    assert (
        accuracy > predictions_pdf.true_tier.value_counts(normalize=True).max() + 0.02
    )


def test_tier_model_beats_baselines_when_early_history_is_masked(
    spark, large_book, warehouse
):
    full_book = Book(spark, large_book)
    masked_book = Book(spark, large_book, warehouse)
    is_masked = (xxhash64("customer_id") % 2 == 0) & (col("valid_to") < "2024-01-01")
    masked_book.snapshot().table.replace(
        full_book.versions().where(~is_masked.eqNullSafe(True))
    )
    ground_truth_df = full_book.attributed_loans("loan_id").where(
        col("origination_tier").isin(*TIERS)
    )
    predictions_pdf = (
        models.unresolved_tier_model(spark, large_book, warehouse)
        .join(attribution_fallback(spark, large_book, warehouse), "loan_id")
        .join(ground_truth_df, "loan_id")
        .toPandas()
    )

    def compute_mean_customer_accuracy(predicted_tier):
        return (
            (predicted_tier == predictions_pdf.origination_tier)
            .groupby(predictions_pdf.customer_id)
            .mean()
            .mean()
        )

    nearest_tier = predictions_pdf.risk_tier
    majority_tier = predictions_pdf.origination_tier.mode()[0]
    baseline_accuracy = max(
        map(compute_mean_customer_accuracy, (nearest_tier, majority_tier))
    )
    assert (
        compute_mean_customer_accuracy(predictions_pdf.likely_tier)
        > baseline_accuracy + 0.02
    )


def test_tier_model_scores_exactly_the_unmatched_loans(spark, awkward_book):
    rows = models.unresolved_tier_model(spark, awkward_book).collect()
    unmatched_sql = f"SELECT loan_id AS id FROM ({load_statement('loan_versions')}) WHERE scd_id IS NULL"
    assert sorted(row.loan_id for row in rows) == sorted(
        query_to_pandas(awkward_book, unmatched_sql).index
    )
    assert all(
        row.likely_tier in TIERS and 1 / 3 <= row.tier_probability <= 1 for row in rows
    )


@pytest.mark.parametrize("job", [models.default_model, models.downgrade_model])
def test_future_data_does_not_leak_into_scores(spark, awkward_book, tmp_path, job):
    tables = generate_edge_case_tables(seed=1)
    for loan in tables["raw_loans"]:
        if (loan["origination_date"] or date.min) >= date(2024, 7, 1):
            loan["status"] = "defaulted"
    for version in tables["customer_versions"] if job is models.downgrade_model else []:
        if version["valid_from"] >= at("2024-07-01"):
            version["risk_tier"] = "High-Risk"
    scores = collect_probabilities(
        job(spark, write_tables(tmp_path, **tables))
    ).to_dict()
    assert scores and scores == pytest.approx(
        collect_probabilities(job(spark, awkward_book)).to_dict()
    )


def test_model_is_saved_when_training_data_is_empty(spark, empty_book, warehouse):
    assert models.default_model(spark, empty_book, warehouse).isEmpty()
    assert list(models.load_model(warehouse, "default_risk").points) == ["default"]


def test_scorecard_fits_high_cardinality_feature(spark):
    train_df = spark.range(600 * 20).selectExpr(
        "id % 600 AS kind", "id div 600 < if(id % 2 = 0, 18, 2) AS hit"
    )
    scorecard = Scorecard.fit(train_df, ["kind"], {"hit": col("hit")})
    hit_probs = dict(
        train_df.select("kind", scorecard.probability("hit")).distinct().collect()
    )
    assert hit_probs == pytest.approx(
        {kind: (0.9, 0.1)[kind % 2] for kind in range(600)}, abs=0.1
    )


def test_scorecard_recovers_rates_and_round_trips_through_dataframe(spark):
    rates = {"a": 0.1, "b": 0.7, None: 0.4}
    rows = [(kind, n < 100 * rate) for kind, rate in rates.items() for n in range(100)]
    outcomes = {"hit": col("hit"), "never": lit(False)}
    scorecard = Scorecard.fit(
        create_df(spark, "kind string, hit boolean", rows), ["kind"], outcomes
    )
    assert Scorecard.from_frame(scorecard.to_frame(spark)) == scorecard

    features_df = create_df(
        spark, "kind string", [(kind,) for kind in [*rates, "unseen"]]
    )
    hit_probs, never_probs = (
        dict(features_df.select("kind", scorecard.probability(o)).collect())
        for o in outcomes
    )
    assert 0.1 < hit_probs.pop("unseen") < 0.7
    assert hit_probs == pytest.approx(rates, abs=0.01)
    assert max(never_probs.values()) < 0.001

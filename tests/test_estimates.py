"""Tests that sketch-based and sampled estimates stay within their stated error bounds."""

from collections import defaultdict
from math import sqrt

import pytest

from tests.helpers import run_sql
from tierline.plans import estimates
from tierline.plans.book import TIERS
from tierline.statements import load_statement


@pytest.fixture(params=["large_book", "awkward_book", "empty_book"])
def book(request):
    return request.getfixturevalue(request.param)


def query_loan_versions(data_dir, columns):
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({load_statement('loan_versions')})"
    )[1]


def get_misattribution_contributions(data_dir):
    """Return each loan's contribution to misattributed principal, keyed by tier."""
    loans = query_loan_versions(
        data_dir, "origination_tier, current_tier, principal_amount::DOUBLE"
    )
    return {
        tier: [
            ((origination_tier == tier) - (current_tier == tier)) * (amount or 0)
            for origination_tier, current_tier, amount in loans
        ]
        for tier in TIERS
    }


def test_approx_borrower_counts_are_within_five_percent(spark, book):
    borrowers = defaultdict(list)
    columns = "coalesce(origination_tier, 'Unresolved'), origination_date, customer_id"
    for tier, origination_date, customer_id in query_loan_versions(book, columns):
        if origination_date is not None and customer_id is not None:
            borrowers[tier, origination_date.replace(day=1)].append(customer_id)
            borrowers[tier, None].append(customer_id)

    rows = estimates.approx_borrowers_by_tier(spark, book).collect()
    assert len(rows) == len(borrowers)
    for tier, month, loan_count, estimate in rows:
        assert loan_count == len(borrowers[tier, month])
        assert estimate == pytest.approx(len(set(borrowers[tier, month])), rel=0.05)


def test_approx_quantiles_are_input_values_within_rank_error_bound(spark, book):
    amounts = defaultdict(list)
    for origination_label, current_label, amount in query_loan_versions(
        book, "origination_label, current_label, principal_amount"
    ):
        if amount is not None:
            amounts["origination", origination_label].append(amount)
            amounts["current", current_label].append(amount)

    rows = estimates.approx_principal_quantiles(spark, book).collect()
    assert len(rows) == len(amounts)
    for basis, tier, count, *quantiles in rows:
        ranked = list(enumerate(sorted(amounts[basis, tier]), 1))
        assert count == len(ranked)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            rank_tolerance = count / 1000 + 1
            assert quantile in (
                value
                for rank, value in ranked
                if abs(rank - probability * count) <= rank_tolerance
            )


def test_ten_percent_sample_is_deterministic_and_within_six_standard_errors(
    spark, book
):
    estimated = dict(estimates.sampled_misattribution(spark, book).collect())
    assert estimated == dict(estimates.sampled_misattribution(spark, book).collect())
    assert set(estimated) == set(TIERS)
    for tier, contributions in get_misattribution_contributions(book).items():
        assert abs(estimated[tier] - sum(contributions)) <= 18 * sqrt(
            sum(x**2 for x in contributions)
        )


def test_full_sample_is_exact_and_partial_sample_depends_on_seed(spark, awkward_book):
    def estimate_misattribution(**options):
        return dict(
            estimates.sampled_misattribution(spark, awkward_book, **options).collect()
        )

    exact = {
        tier: sum(contributions)
        for tier, contributions in get_misattribution_contributions(
            awkward_book
        ).items()
    }
    assert estimate_misattribution(share=1.0) == pytest.approx(exact)
    assert estimate_misattribution(seed=1) != estimate_misattribution(seed=2)


def test_finds_all_heavy_hitters_when_customers_exceed_sketch_capacity(
    spark, large_book
):
    actual = estimates.approx_heavy_borrowers(spark, large_book).collect()
    _, exact = run_sql(large_book, load_statement("approx_heavy_borrowers"))
    assert actual and sorted(actual) == sorted(exact)

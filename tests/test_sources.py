"""Tests for raw data ingestion, loan validation and batch changes to the customer source."""

from datetime import date
from decimal import Decimal

import pytest

from tests.helpers import (
    assert_matches_reference_sql,
    at,
    to_multiset,
    run_sql,
    stopping_before_commit,
)
from tests.odd_lines import CUSTOMER_LINES, LOAN_LINES
from tierline.errors import CheckFailed, CheckWarning
from tierline.plans import loading, source_changes
from tierline.plans.book import Book
from tierline.plans.source_changes import TierMove
from tierline.session import plan_text
from tierline.sources.table import Table
from tierline.sources.warehouse import AUDIT, STAGING
from tierline.statements import load_statement


def assert_expected_rejections(warehouse, table_name, lines):
    rejected_df = (
        warehouse.table(table_name, AUDIT)
        .read()
        .select("raw_line", "reason", "file_name")
    )
    expected = ((line, reason, "delivery.txt") for line, reason in lines if reason)
    assert to_multiset(rejected_df.collect()) == to_multiset(expected)


def test_every_loan_line_is_loaded_superseded_or_rejected(
    spark, awkward_book, warehouse
):
    loading.load_raw_loans(spark, awkward_book, warehouse)
    loans = sorted(loading.load_raw_loans(spark, awkward_book, warehouse).collect())
    assert [loan.loan_id for loan in loans] == [1, 2, 10**18 - 1]
    assert loans[0][:6] == (1, 8, "home", Decimal("-0.01"), date(2024, 3, 1), "ACTIVE")
    assert_expected_rejections(warehouse, "rejected_loans", LOAN_LINES)


def test_every_customer_line_is_loaded_superseded_or_rejected(
    spark, awkward_book, warehouse
):
    customers_df = loading.load_raw_customers(spark, awkward_book, warehouse)
    min_id_row, resent_row, edge_date_row = sorted(customers_df.collect())
    assert (min_id_row.customer_id, min_id_row.email, min_id_row.city) == (
        -(2**63),
        None,
        "",
    )
    assert (resent_row.full_name, resent_row.city) == (' Åsa "Å"\t', None)
    assert (edge_date_row.member_since, edge_date_row.updated_at) == (
        date(2024, 2, 29),
        at("2025-03-09 02:30"),
    )
    assert_expected_rejections(warehouse, "rejected_customers", CUSTOMER_LINES)


def test_each_loan_is_either_valid_or_quarantined(spark, awkward_book, warehouse):
    invalid_loans = loading.loan_quarantine(spark, awkward_book, warehouse).collect()
    table = warehouse.table("validated_loans", STAGING)
    valid_ids, quarantined_ids = (
        [loan.loan_id for loan in table.read(partition).collect()]
        for partition in (loading.SOUND, loading.QUARANTINED)
    )
    assert set(quarantined_ids) == {loan.loan_id for loan in invalid_loans}
    assert valid_ids and sorted(valid_ids + quarantined_ids) == list(range(450))


def test_loans_are_validated_without_being_sorted(
    spark, awkward_book, either_size, monkeypatch
):
    plans, original_write = [], Table.write

    def capture_plan_and_write(table, df):
        plans.append(plan_text(df))
        return original_write(table, df)

    monkeypatch.setattr(Table, "write", capture_plan_and_write)
    job = loading.loan_quarantine
    assert_matches_reference_sql(job, job(spark, awkward_book), awkward_book)
    (plan,) = plans
    assert "HashJoin" in plan and "Sort" not in plan


def test_batches_report_affected_customer_count_and_are_idempotent(
    spark, awkward_book, warehouse
):
    def count_matching_customers(table_name):
        join_sql = f"({load_statement('current_source')}) SEMI JOIN {table_name} USING (customer_id)"
        return len(
            run_sql(awkward_book, f"SELECT DISTINCT customer_id FROM {join_sql}")[1]
        )

    book = Book(spark, awkward_book, warehouse)
    job = source_changes.apply_tier_changes
    updated_count = source_changes.update_tiers(book, book.delivered("tier_updates"))
    assert updated_count == count_matching_customers("tier_updates")
    assert_matches_reference_sql(job, job(spark, awkward_book, warehouse), awkward_book)

    requests_df = book.delivered("deletion_requests")
    deleted_counts = [
        source_changes.delete_customers(book, requests_df) for _ in range(2)
    ]
    assert deleted_counts == [count_matching_customers("deletion_requests"), 0]


def test_interrupted_batch_deletes_no_customers(spark, awkward_book, warehouse):
    with stopping_before_commit("customers", 2):
        source_changes.apply_hard_deletes(spark, awkward_book, warehouse)
    stored_df = Book(spark, awkward_book, warehouse).customers()
    assert to_multiset(stored_df.collect()) == to_multiset(
        Book(spark, awkward_book).customers().distinct().collect()
    )


def test_rejects_entire_batch_with_too_few_candidates(spark, awkward_book):
    moves = [TierMove("Standard", "Premium", 2), TierMove.parse("Watchlist:Standard:1")]
    with pytest.warns(CheckWarning, match="2 Standard for 2 moves, 0 Watchlist for 1"):
        assert source_changes.tier_change_candidates(
            spark, awkward_book, moves=moves
        ).isEmpty()
    with pytest.raises(CheckFailed):
        source_changes.tier_change_candidates(
            spark, awkward_book, moves=moves, strict=True
        )

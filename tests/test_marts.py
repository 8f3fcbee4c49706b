"""Building the marts, and the checks that guard them."""

from datetime import date, timedelta

import pytest

from tests.helpers import (
    assert_matches_reference_sql,
    at,
    to_multiset,
    create_df,
    stopping_before_commit,
    write_tables,
)
from tierline.errors import CheckFailed, CheckWarning
from tierline.operators.quality import accepted_values, not_null, run_tests, unique
from tierline.plans import marts, quality, staging
from tierline.plans.book import Book
from tierline.plans.end_to_end import misattribution_end_to_end
from tierline.plans.snapshots import snapshot_merge_run
from tierline.sources.warehouse import AUDIT, MARTS, STAGING

MODELS = {
    staging.stg_customers: STAGING,
    staging.stg_loans: STAGING,
    marts.dim_customers: MARTS,
    marts.dim_customers_history: MARTS,
    marts.fct_loans_type1: MARTS,
    marts.fct_loans_type2: MARTS,
    marts.report_misattribution: MARTS,
}


def test_a_build_run_again_after_a_stop_publishes_all_models(
    spark, awkward_book, warehouse
):
    with stopping_before_commit("fct_loans_type2", 1):
        marts.build_marts(spark, awkward_book, warehouse)
    marts.build_marts(spark, awkward_book, warehouse)
    for model, layer in MODELS.items():
        name = f"{warehouse.prefix}{layer}.{model.__name__}"
        assert (spark.catalog.getTable(name).tableType == "VIEW") == (layer == STAGING)
        assert_matches_reference_sql(model, spark.table(name), awkward_book)

    with pytest.raises(CheckFailed, match="mart tests failed"):
        quality.check_marts(spark, awkward_book, warehouse, strict=True)
    assert_matches_reference_sql(
        quality.check_marts, warehouse.table("mart_tests", AUDIT).read(), awkward_book
    )
    assert warehouse.table(marts.REPORT, MARTS).head.number == 1


def test_a_build_shows_one_commit_although_a_run_commits_meanwhile(
    spark, awkward_book, warehouse, monkeypatch
):
    Book(spark, awkward_book, warehouse).inherited_snapshot()
    versions = Book.versions

    def versions_before_a_rival_run(book):
        opened = versions(book)
        snapshot_merge_run(spark, awkward_book, warehouse)
        return opened

    monkeypatch.setattr(Book, "versions", versions_before_a_rival_run)
    marts.build_marts(spark, awkward_book, warehouse)
    for model in (model for model, layer in MODELS.items() if layer == MARTS):
        assert_matches_reference_sql(
            model, warehouse.table(model.__name__, MARTS).read(), awkward_book
        )


def test_the_whole_run_resumes_without_doubling_versions(
    spark, awkward_book, warehouse
):
    with stopping_before_commit(marts.REPORT, 1):
        misattribution_end_to_end(spark, awkward_book, warehouse)
    report = misattribution_end_to_end(spark, awkward_book, warehouse)
    assert_matches_reference_sql(misattribution_end_to_end, report, awkward_book)
    tiers = [row.risk_tier for row in report.collect()]
    assert tiers == sorted(tiers)
    assert warehouse.table("mart_tests", AUDIT).read().count() == 19


def test_facts_that_have_fallen_behind_do_not_reconcile(spark, warehouse, tmp_path):
    def delivery(name, amounts, customers):
        since = at("2024-01-01")
        made = {"origination_date": date(2024, 2, 1)}
        return write_tables(
            tmp_path / name,
            raw_loans=[
                {"loan_id": n, "customer_id": n, "principal_amount": amount, **made}
                for n, amount in amounts.items()
            ],
            customer_versions=[
                {"scd_id": f"v{n}", "customer_id": n, "valid_from": since}
                for n in customers
            ],
        )

    built_from = delivery("first", {1: 10, 2: 20, 3: 30, 4: 40}, [1, 2])
    quality.fact_reconciliation(spark, built_from, warehouse, strict=True)
    since_then = delivery("second", {1: 10, 2: 20, 3: 35, 5: 50}, [1])
    with pytest.warns(CheckWarning, match="do not tie"):
        tied = quality.fact_reconciliation(spark, since_then, warehouse)
    assert sorted(tied.where("model = 'fct_loans_type2'").drop("model").collect()) == [
        ("altered", 1, 35, 30),
        ("matched", 1, 10, 10),
        ("missing", 1, 50, 0),
        ("orphaned", 1, 20, 20),
        ("unknown", 1, 0, 40),
    ]


def test_column_tests_leave_nulls_to_not_null(spark):
    values = create_df(
        spark, "v string", [(v,) for v in ["a", "a", "a", "b", "x", "x", None, None]]
    )
    tests = [unique("v"), not_null("v"), accepted_values("v", ["a", "b", "x"])]
    results = run_tests({"t": values}, {"t": tests}).select(
        "test_name", "failures", "status"
    )
    assert to_multiset(results.collect()) == to_multiset(
        [("unique", 2, "fail"), ("not_null", 2, "fail"), ("accepted_values", 0, "pass")]
    )


def test_freshness_trips_only_beyond_its_limits(spark, tmp_path):
    tick = timedelta(microseconds=1)
    synced = at("2025-03-08 12:00")
    ages = [
        timedelta(hours=hours) + extra
        for hours in (24, 48)
        for extra in (0 * tick, tick)
    ]
    extracts = [{"extracted_at": synced + age, "_synced_at": synced} for age in ages]
    folder = write_tables(tmp_path, customer_extracts=extracts)

    with pytest.warns(CheckWarning, match="2 runs with a warning, 1 with an error"):
        checked = sorted(quality.source_freshness(spark, folder).collect())
    assert [run.status for run in checked] == ["pass", "warn", "warn", "error"]
    with pytest.raises(CheckFailed):
        quality.source_freshness(spark, folder, strict=True)
    quality.source_freshness(spark, folder, error_hours=49, strict=True)
    never_loaded = quality.source_freshness(spark, folder, loaded_at="updated_at")
    assert {run.status for run in never_loaded.collect()} == {"error"}

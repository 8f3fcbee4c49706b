"""Test jobs against a small synthetic loan portfolio with hand-calculated expected results."""

from collections import Counter
from datetime import date
from functools import partial
from hashlib import md5

import pytest

from tests.helpers import at, to_multiset, write_tables
from tierline.jobs import get_all_jobs

S = "Standard"
P = "Premium"
H = "High-Risk"
NONE = "Deleted / Unresolved"
FEB = at("2025-02-01")
MAR = at("2025-03-01")
APR = at("2025-04-01")
UPGRADED_AT = at("2024-02-01 09:00")
on = date.fromisoformat


def table(columns, rows, **common):
    return [dict(zip(columns.split(), row, strict=True)) | common for row in rows]


# Ann is upgraded and later changes city, Bob is deleted, Cy's history has a gap, and Di joins late.
VERSIONS = table(
    "scd_id customer_id full_name email city risk_tier valid_from valid_to",
    [
        *[("a1", 1, "Ann", "x@e", "Oslo", S, at("2022-06-01"), UPGRADED_AT)] * 2,
        ("a2", 1, "Ann", "x@e", "Oslo", P, UPGRADED_AT, at("2024-05-01")),
        ("a3", 1, "Ann", "x@e", "Rome", P, at("2024-05-01"), None),
        ("b1", 2, "Bob", " X@E ", "Pune", S, at("2022-06-01"), at("2024-08-01")),
        ("c1", 3, "Cy", "", None, None, at("2024-01-01"), at("2024-02-01")),
        ("c2", 3, "Cy", "", None, H, at("2024-04-15"), None),
        ("d1", 4, "Di", "", None, S, at("2024-12-01"), None),
    ],
)
LOANS = table(
    "loan_id customer_id origination_date principal_amount status",
    [
        (1, 1, on("2024-01-15"), 100, "defaulted"),
        (2, 1, on("2024-02-01"), 200, "active"),
        (3, 2, on("2024-01-15"), 400, "active"),
        (4, 2, on("2024-09-01"), 800, "closed"),
        (5, 3, on("2023-12-01"), 10, "closed"),
        (6, 3, on("2024-01-15"), 20, "closed"),
        (7, 3, on("2024-03-01"), 40, "active"),
        (8, 9, on("2024-01-15"), 1, "active"),
        (9, None, on("2024-01-15"), 2, "closed"),
        (10, 1, None, 4, "closed"),
    ],
    _synced_at=at("2025-07-01"),
)
EXTRACTS = table(
    "extracted_at customer_id risk_tier updated_at _is_deleted",
    [
        (FEB, 1, P, at("2024-05-01"), False),
        (MAR, 1, P, at("2024-05-01"), False),
        (APR, 1, H, at("2024-05-01"), False),
        (FEB, 3, H, at("2024-04-15"), False),
        (FEB, 4, S, at("2024-12-01"), False),
        (MAR, 4, S, at("2025-02-10"), False),
        (APR, 4, S, at("2025-03-10"), True),
        (APR, 9, P, at("2024-01-01"), False),
    ],
    full_name="Ann",
    email="x@e",
    city="Rome",
)
CUSTOMER_CHANGES = table(
    "change_id op risk_tier changed_at _synced_at",
    [
        (1, "I", P, at("2025-01-01"), at("2025-01-01")),
        (2, "U", S, at("2025-02-10"), at("2025-02-10")),
        (3, "U", P, at("2025-02-12"), at("2025-02-12")),
        (4, "U", P, at("2025-02-20"), at("2025-02-20")),
        (5, "U", H, at("2025-08-01"), at("2025-08-20")),
        (6, "D", None, at("2025-11-15"), at("2025-11-15")),
    ],
    customer_id=1,
)
LOAN_CHANGES = table(
    "change_id op loan_id customer_id principal_amount status changed_at",
    [
        (1, "I", 11, 1, 50, "active", at("2025-08-10")),
        (2, "D", 3, None, None, None, at("2025-08-15")),
        (3, "U", 11, 1, 50, "closed", at("2025-10-05")),
    ],
)
DECISIONS = table(
    "update_id customer_id new_tier updated_at",
    [
        (1, 1, H, at("2024-01-10")),
        (2, 2, S, at("2024-01-10")),
        (3, 2, P, at("2024-01-16")),
    ],
)
DELETION_REQUESTS = table(
    "customer_id request_kind", [(2, " Erasure"), (3, "closure"), (9, "erasure")]
)
RAW_LINES = table(
    "line_id raw_line",
    enumerate(
        [
            "7,,,,,,",
            "7,1",
            ",1,,,,,",
            "7,1,Auto,1.234,2024-02-30,,",
            "7,1,,1,2024-02-30,,",
        ]
    ),
)

# Maps (job name, columns to select, row filter) to the expected rows.
EXPECTED_RESULTS = {
    ("unresolved_breakdown", "*", "true"): [
        ("resolved", 3, 700),
        ("after_close", 1, 800),
        ("before_first_version", 1, 10),
        ("null_tier", 1, 20),
        ("in_gap", 1, 40),
        ("no_history", 1, 1),
        ("no_customer_id", 1, 2),
        ("no_date", 1, 4),
    ],
    ("reconciliation_bridge", "*", "true"): [
        (S, 0, 0, 0, 100, 400, 500),
        (P, 304, 100, 4, 0, 0, 200),
        (H, 70, 0, 70, 0, 0, 0),
    ],
    ("misattribution_rollup", "*", "detail_level = 1"): [
        (1, S, None, None, 0, 500, 500),
        (1, P, None, None, 304, 200, -104),
        (1, H, None, None, 70, 0, -70),
        (1, NONE, None, None, 1203, 877, -326),
    ],
    ("attribute_misattribution", "*", "true"): [
        ("Rome", 304, 0, -304, 3, 0),
        (NONE, 1273, 0, -1273, 7, 0),
        ("Oslo", 0, 400, 400, 0, 3),
        ("Pune", 0, 400, 400, 0, 1),
    ],
    ("period_restatement", "*", "restated_by != 0"): [
        (on("2024-06-30"), on("2023-10-01"), H, 10, 10),
        (on("2024-06-30"), on("2023-10-01"), NONE, 0, -10),
        (on("2024-06-30"), on("2024-01-01"), H, 60, 60),
        (on("2024-06-30"), on("2024-01-01"), NONE, 3, -60),
        (on("2024-09-30"), on("2024-01-01"), S, 0, -400),
        (on("2024-09-30"), on("2024-01-01"), NONE, 403, 400),
    ],
    ("default_rate_by_tier", "*", "origination_year = 2024"): [
        ("origination", 2024, S, 2, 1, 0.5, 100),
        ("origination", 2024, P, 1, 0, 0, 0),
        ("origination", 2024, NONE, 5, 0, 0, 0),
        ("current", 2024, P, 2, 1, 0.5, 100),
        ("current", 2024, H, 2, 0, 0, 0),
        ("current", 2024, NONE, 4, 0, 0, 0),
    ],
    (
        "bi_denormalized_join",
        "loan_id risk_tier_at_origination full_name city",
        "true",
    ): [
        *[(1, S, "Ann", "Rome"), (2, P, "Ann", "Rome"), (10, None, "Ann", "Rome")],
        (3, S, None, None),
        *[(loan, None, "Cy", None) for loan in (5, 6, 7)],
        *[(loan, None, None, None) for loan in (4, 8, 9)],
    ],
    ("bi_surrogate_key_join", "loan_id customer_snapshot_key city", "true"): [
        *[(1, "a1", "Oslo"), (2, "a2", "Oslo"), (3, "b1", "Pune"), (6, "c1", None)],
        *[(loan, None, None) for loan in (4, 5, 7, 8, 9, 10)],
    ],
    ("fact_preview", "*", "loan_id <= 4"): [
        *[(1, 1, "a1", S, 100)] * 2,
        *[(2, 1, "a2", P, 200), (3, 2, "b1", S, 400), (4, 2, None, None, 800)],
    ],
    ("attribution_fallback", "*", "true"): [
        *[(1, "a1", S, "exact"), (2, "a2", P, "exact"), (3, "b1", S, "exact")],
        *[(4, "b1", S, "previous"), (5, "c1", None, "earliest")],
        *[(6, "c1", None, "exact"), (7, "c1", None, "previous")],
        *[(loan, None, None, "none") for loan in (8, 9, 10)],
    ],
    ("change_day_loans", "*", "true"): [
        (2, 1, on("2024-02-01"), 200, S, P, UPGRADED_AT)
    ],
    ("fact_restatement", "*", "true"): [(1, 1, 100, on("2024-01-15"), S, H, 1)],
    ("snapshot_run_impact", "loan_id old_tier new_tier", "true"): [(8, None, P)],
    ("purge_fact_impact", "*", "true"): [
        (S, 2, 1, 1, 400),
        (P, 1, 0, 0, 0),
        ("Unresolved", 1, 0, 0, 0),
    ],
    ("linked_erasure_scope", "*", "true"): [(1, 1, 2, False), (2, 1, 2, True)],
    ("attribute_change_audit", "*", "true"): [
        ("a2", 1, UPGRADED_AT, "risk_tier", S, P),
        ("a3", 1, at("2024-05-01"), "city", "Oslo", "Rome"),
        ("c2", 3, at("2024-04-15"), "risk_tier", None, H),
    ],
    ("history_tier_spells", "*", "customer_id IN (1, 3)"): [
        (1, S, at("2022-06-01"), UPGRADED_AT, 1),
        (1, P, UPGRADED_AT, None, 2),
        (3, None, at("2024-01-01"), at("2024-02-01"), 1),
        (3, H, at("2024-04-15"), None, 1),
    ],
    ("surrogate_key_remap", "old_scd_id new_scd_id loan_count", "true"): [
        *[(key, None, 1) for key in ("a1", "a2", "b1", "c1")],
        *[(key, None, 0) for key in ("c2", "d1")],
        ("a3", md5(b"1|2024-05-01 00:00:00.000000").hexdigest(), 0),
    ],
    ("month_end_tier_counts", "*", "entered_count + left_count > 0"): [
        (on("2024-01-31"), "Unresolved", 1, 1, 0),
        (on("2024-02-29"), "Unresolved", 0, 0, 1),
        (on("2024-02-29"), S, 1, 0, 1),
        (on("2024-02-29"), P, 1, 1, 0),
        (on("2024-04-30"), H, 1, 1, 0),
        (on("2024-08-31"), S, 0, 0, 1),
        (on("2024-12-31"), S, 1, 1, 0),
    ],
    ("tier_transition_rates", "*", "from_tier != to_tier"): [
        (on("2024-03-31"), S, P, 1, 0.5),
        (on("2024-09-30"), S, "Exited", 1, 1.0),
    ],
    ("tier_mix_projection", "state expected_customers", "quarters_ahead = 2"): [
        *[(S, 100 / 144), (P, 1 + 22 / 144), (H, 1.0), ("Exited", 22 / 144)],
    ],
    ("extract_change_audit", "*", "true"): [
        (MAR, 3, "removed", H, None),
        (MAR, 4, "touched", S, S),
        (APR, 1, "silent", P, H),
        (APR, 4, "updated", S, S),
        (APR, 9, "added", None, P),
    ],
    ("ghost_customers", "*", "true"): [
        (3, "hard_deleted", 1, 40),
        (4, "soft_deleted", 0, 0),
    ],
    ("snapshot_drift", "*", "true"): [(1, "a3", "risk_tier", P, H)],
    ("snapshot_check_strategy", "customer_id risk_tier valid_from valid_to", "true"): [
        *[(1, P, FEB, APR), (1, H, APR, None), (3, H, FEB, MAR)],
        *[(4, S, FEB, None), (9, P, APR, None)],
    ],
    ("snapshot_keep_deleted", "customer_id valid_from is_ghost", "valid_to IS NULL"): [
        (1, at("2024-05-01"), False),
        (3, at("2024-04-15"), True),
        (4, at("2025-03-10"), False),
        (9, at("2024-01-01"), False),
    ],
    ("snapshot_staged_source", "*", "customer_id IN (3, 4)"): [
        (3, H, at("2024-04-15"), MAR),
        (4, S, at("2024-12-01"), at("2025-02-10")),
        (4, S, at("2025-02-10"), APR),
    ],
    ("snapshot_run_ledger", "*", "true"): [
        (FEB, 3, 0, 0, 0, 3, 3),
        (MAR, 0, 0, 1, 1, 2, 4),
        (APR, 1, 0, 1, 0, 3, 6),
    ],
    ("history_from_changes", "risk_tier valid_from valid_to", "true"): [
        (P, at("2025-01-01"), at("2025-02-10")),
        (S, at("2025-02-10"), at("2025-02-12")),
        (P, at("2025-02-12"), at("2025-08-01")),
        (H, at("2025-08-01"), at("2025-11-15")),
    ],
    ("missed_changes", "*", "true"): [(1, S, at("2025-02-10"), at("2025-02-12"), 0, 0)],
    ("snapshot_cadence_loss", "*", "missed_spells > 0"): [(7 * 24, S, 1, 1, 1.0)],
    ("attribution_as_known", "*", "true"): [(1, 11, 1, at("2025-08-10"), P, H, True)],
    ("loan_status_history", "*", "loan_id IN (2, 3, 11)"): [
        (2, "active", at("2025-07-01"), None),
        (3, "active", at("2025-07-01"), at("2025-08-15")),
        (11, "active", at("2025-08-10"), at("2025-10-05")),
        (11, "closed", at("2025-10-05"), None),
    ],
    ("status_tier_timeline", "*", "true"): [
        (11, 1, "active", H, at("2025-08-10"), at("2025-10-05")),
        (11, 1, "closed", H, at("2025-10-05"), at("2025-11-15")),
        (11, 1, "closed", None, at("2025-11-15"), None),
    ],
    ("month_end_exposure", "*", "month(month_end) IN (7, 8, 10, 11)"): [
        *[(on("2025-07-31"), P, 1, 1, 200), (on("2025-07-31"), NONE, 3, 3, 441)],
        *[(on("2025-08-31"), H, 2, 1, 250), (on("2025-08-31"), NONE, 2, 2, 41)],
        *[(on("2025-10-31"), H, 1, 1, 200), (on("2025-10-31"), NONE, 2, 2, 41)],
        (on("2025-11-30"), NONE, 3, 3, 241),
    ],
    ("loan_load_rejects", "line_id reason", "true"): [
        *[
            (1, "field_count"),
            (2, "loan_id"),
            (3, "principal_amount"),
            (4, "origination_date"),
        ],
    ],
}


@pytest.fixture(scope="module")
def jobs(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        customer_versions=VERSIONS,
        raw_loans=LOANS,
        customer_extracts=EXTRACTS,
        customer_changes=CUSTOMER_CHANGES,
        loan_changes=LOAN_CHANGES,
        tier_updates=DECISIONS,
        deletion_requests=DELETION_REQUESTS,
        loan_lines=RAW_LINES,
    )
    return {name: partial(job, spark, data_dir) for name, job in get_all_jobs().items()}


@pytest.fixture(scope="module")
def on_awkward_book(spark, awkward_book):
    return lambda name: get_all_jobs()[name](spark, awkward_book).collect()


def sums(rows, value_column, *group_keys):
    totals = Counter()
    for row in rows:
        totals[tuple(row[key] for key in group_keys)] += row[value_column] or 0
    return list(totals.values())


@pytest.mark.parametrize(
    ("name", "columns", "rows"),
    EXPECTED_RESULTS,
    ids=[name for name, *_ in EXPECTED_RESULTS],
)
def test_job_output_matches_expected_rows(jobs, name, columns, rows):
    actual = jobs[name]().where(rows).select(columns.split()).collect()
    assert to_multiset(actual) == to_multiset(EXPECTED_RESULTS[name, columns, rows])


def test_audit_sample_selects_min_hash_and_weights_by_stratum_size(jobs):
    strata = [[1], [2], [3], [4, 8, 9], [5, 6, 7], [10]]
    min_by_hash = partial(min, key=lambda loan: md5(str(loan).encode()).hexdigest())
    sample = (
        jobs["audit_sample"](per_stratum=1).select("loan_id", "sample_weight").collect()
    )
    assert to_multiset(sample) == to_multiset(
        (min_by_hash(loans), len(loans)) for loans in strata
    )


def test_bridge_reconciles_type1_to_type2_principal(on_awkward_book):
    for row in on_awkward_book("reconciliation_bridge"):
        unchanged_principal = (
            row.type1_principal - row.moved_in - row.no_origination_tier
        )
        assert (
            row.type2_principal
            == unchanged_principal + row.moved_out + row.no_current_tier
        )


def test_reattributed_principal_nets_to_zero(on_awkward_book):
    rollup, restated = map(
        on_awkward_book, ["misattribution_rollup", "period_restatement"]
    )
    assert sums(rollup, "misattribution_amount", "detail_level") == [0, 0, 0]
    assert set(sums(restated, "restated_by", "report_date", "origination_quarter")) == {
        0
    }


def test_transition_rates_sum_to_one(on_awkward_book):
    totals = sums(
        on_awkward_book("tier_transition_rates"), "rate", "quarter_end", "from_tier"
    )
    assert totals and totals == pytest.approx([1] * len(totals))


def test_month_end_count_equals_previous_count_plus_net_change(on_awkward_book):
    counts = Counter()
    for row in sorted(on_awkward_book("month_end_tier_counts")):
        if row.month_end > on("2023-01-31"):
            assert (
                row.customer_count
                == counts[row.risk_tier] + row.entered_count - row.left_count
            )
        counts[row.risk_tier] = row.customer_count

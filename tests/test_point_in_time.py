"""Tests for point-in-time joins on a non-customer dimension, against a brute-force Python reference."""

from collections import Counter, namedtuple
from datetime import date, timedelta
from random import Random

import pytest

from tests.helpers import at, to_multiset, create_df
from tierline.operators.attribution import AttributionSpec, compare_attributions
from tierline.operators.matching import match_current, match_on_day
from tierline.operators.timeline import Timeline

Version = namedtuple("Version", "scd_id account plan valid_from valid_to")
Bill = namedtuple("Bill", "bill account billed_on amount")
VERSIONS_SCHEMA = "scd_id string, account string, plan string, valid_from timestamp_ntz, valid_to timestamp_ntz"
BILLS_SCHEMA = "bill int, account string, billed_on date, amount int"


def generate_accounts():
    """Generate account versions (contiguous, nested, duplicate, random or extreme intervals) and bills."""
    rng, start = Random(5), at("1969-06-01 09:00")

    def add_days(days):
        return start + timedelta(days=days)

    intervals = {
        "sound": [(add_days(9 * n), add_days(9 * n + 9)) for n in range(40)],
        "nested": [(add_days(10 * n), add_days(400 - 10 * n)) for n in range(20)],
        "nested briefly": [
            (add_days(0), None),
            (add_days(50), add_days(300)),
            (add_days(99), add_days(200)),
        ],
        "piled": 40 * [(add_days(100), None)],
        "tangled": [
            (add_days(rng.uniform(0, 400)), add_days(rng.uniform(0, 400)))
            for _ in range(90)
        ],
        "absurd": [(at("0001-01-02"), at("9999-12-30")), (at("9000-01-01"), None)]
        + [(add_days(40 * n), add_days(40 * n + 15)) for n in range(8)],
        None: [(add_days(0), None)],
    }
    versions = [
        Version(
            f"{rng.getrandbits(64):x}",
            account,
            rng.choice(["S", "M", "L", None]),
            *interval,
        )
        for account in intervals
        for interval in intervals[account]
    ]
    days = [add_days(n).date() for n in range(-3, 410, 7)] + [
        None,
        date(1, 1, 1),
        date(9500, 1, 1),
    ]
    account_days = [
        (account, day) for account in [*intervals, "unknown"] for day in days
    ]
    return versions, [
        Bill(n, *pair, rng.randrange(100)) for n, pair in enumerate(account_days)
    ]


ALL_VERSIONS, ALL_BILLS = generate_accounts()


def get_versions_for_bill(bill):
    return [
        v
        for v in ALL_VERSIONS
        if bill.account is not None and v.account == bill.account
    ]


def covering(bill):
    return [
        v
        for v in get_versions_for_bill(bill)
        if bill.billed_on
        and v.valid_from.date() <= bill.billed_on
        and (v.valid_to is None or bill.billed_on < v.valid_to.date())
    ]


def still_open(bill):
    return [v for v in get_versions_for_bill(bill) if v.valid_to is None]


def get_expected_pairs(match_fn):
    return to_multiset(
        (b.bill, scd_id)
        for b in ALL_BILLS
        for scd_id in [v.scd_id for v in match_fn(b)] or [None]
    )


@pytest.fixture
def tables(spark, either_size):
    return create_df(spark, BILLS_SCHEMA, ALL_BILLS), create_df(
        spark, VERSIONS_SCHEMA, ALL_VERSIONS
    )


def test_timeline_lookup_returns_latest_as_of_and_open_versions(tables):
    bills_df, versions_df = tables
    result_df = Timeline.of(versions_df, "account", ["scd_id"]).lookup(
        bills_df, "billed_on"
    )

    def get_latest_scd_id(candidates):
        return max(
            ((v.valid_from, v.scd_id) for v in candidates), default=(None, None)
        )[1]

    assert to_multiset(
        result_df.select("bill", "version.scd_id", "current.scd_id").collect()
    ) == to_multiset(
        (
            bill.bill,
            get_latest_scd_id(covering(bill)),
            get_latest_scd_id(still_open(bill)),
        )
        for bill in ALL_BILLS
    )


@pytest.mark.parametrize("clustered", [False, True])
def test_match_on_day_joins_all_versions_valid_on_fact_date(tables, clustered):
    result_df = match_on_day(
        *tables, "account", "billed_on", ["scd_id"], clustered=clustered
    )
    assert to_multiset(
        result_df.select("bill", "scd_id").collect()
    ) == get_expected_pairs(covering)


def test_match_current_joins_all_open_versions(tables):
    result_df = match_current(*tables, "account", ["scd_id"])
    assert to_multiset(
        result_df.select("bill", "scd_id").collect()
    ) == get_expected_pairs(still_open)


def test_compare_attributions_computes_type1_and_type2_totals(tables):
    type1_totals, type2_totals = Counter(), Counter()
    for bill in ALL_BILLS:
        for plan in [v.plan for v in still_open(bill)] or [None]:
            type1_totals[plan or "Deleted / Unresolved"] += bill.amount
        for version in covering(bill):
            type2_totals[version.plan] += bill.amount
    spec = AttributionSpec(
        key="account", attribute="plan", fact_date="billed_on", measure="amount"
    )
    result_df = compare_attributions(*tables, spec).drop("count_type1", "count_type2")
    plans = {*type1_totals, *type2_totals} - {None}
    assert to_multiset(result_df.collect()) == to_multiset(
        (p, type1_totals[p], type2_totals[p], type2_totals[p] - type1_totals[p])
        for p in plans
    )


def test_fact_on_change_date_matches_last_version_of_that_day(spark):
    versions = [
        ("first", "a", "S", at("2024-01-10 15:00"), at("2024-02-01 09:00")),
        ("brief", "a", "M", at("2024-02-01 09:00"), at("2024-02-01 17:00")),
        ("last", "a", "L", at("2024-02-01 17:00"), at("2024-03-01 23:00")),
    ]
    expected = {
        date(2024, 1, 9): None,
        date(2024, 1, 10): "first",
        date(2024, 1, 31): "first",
        date(2024, 2, 1): "last",
        date(2024, 3, 1): None,
    }
    bills_df = create_df(spark, BILLS_SCHEMA, [(0, "a", day, 1) for day in expected])
    history_df = create_df(spark, VERSIONS_SCHEMA, versions)
    result_df = match_on_day(bills_df, history_df, "account", "billed_on", ["scd_id"])
    assert to_multiset(
        result_df.select("billed_on", "scd_id").collect()
    ) == to_multiset(expected.items())


def test_compare_attributions_accepts_any_attribute_type_and_name(spark):
    versions = [(1, 7, date(2024, 1, 1), date(2024, 6, 1))]
    history_df = create_df(
        spark, "id int, amount int, valid_from date, valid_to date", versions
    )
    payments_df = create_df(
        spark, "id int, paid_on date, key double", [(1, date(2024, 2, 1), 2.5)]
    )
    spec = AttributionSpec(
        key="id", attribute="amount", fact_date="paid_on", measure="key"
    )
    result_df = compare_attributions(payments_df, history_df, spec)
    assert sorted(result_df.select("amount", "misattribution_amount").collect()) == [
        ("7", 2.5),
        ("Deleted / Unresolved", -2.5),
    ]

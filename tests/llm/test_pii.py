"""Tests for PII detection by rules and a voting classifier. All names and numbers are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from tests.helpers import to_multiset, create_df
from tests.llm import corpus
from tierline.llm import jobs
from tierline.llm.pii import estimate_reliabilities, find_personal_data


def digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = [
        digit * (1 + position % 2) for position, digit in enumerate(digits(value)[::-1])
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 8 <= len(digits(value)) <= 15),
]


def reference_scan(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def certain(row):
    return [span[:3] for span in row.personal if span.certain]


def test_rule_based_spans_match_reference_scan(spark):
    rng = Random(5)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        "b.c",
        "x@y.z",
        " ",
        "-",
        "+1",
        "(",
        "😀",
        "\n",
        "0255",
        "256",
    ]
    fragments += ["1.2.3", ".4", "4111 1111 1111 1111", "555-0100"]
    texts = ["".join(rng.choices(fragments, k=16)) for _ in range(1_500)]
    rows = find_personal_data(corpus.documents(spark, texts)).collect()
    assert {span[0] for row in rows for span in certain(row)} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert all(certain(row) == reference_scan(row.text) for row in rows)


def test_classifier_detects_pii_and_ignores_similar_non_pii(spark):
    pii_examples = {
        "Please call (212) 555-0147 today": ("local_phone", "(212) 555-0147"),
        "Her SSN is 219-09-9999, she said": ("national_id", "219-09-9999"),
        "Use IBAN DE89 3704 0044 0532 0130 00 only": (
            "iban",
            "DE89 3704 0044 0532 0130 00",
        ),
        "He was born on 1984-03-09 in town": ("birth_date", "1984-03-09"),
        "She lives at 12 Maple Street now": ("address", "12 Maple Street"),
        "We met Dr. Zorvin Quell there": ("name", "Zorvin Quell"),
        "Then came Maria Tolvane again": ("name", "Maria Tolvane"),
        "My card 3782 822463 10005 expired": ("card", "3782 822463 10005"),
    }
    non_pii_texts = [
        "Released on 2021-05-04",
        "See version 300.1.2.3",
        "Our order 1234567890123456",
    ]
    non_pii_texts += ["The General Public License applies", "Across the Great Plains"]
    non_pii_texts += ["Part 000-12-3456"]
    for row in find_personal_data(
        corpus.documents(spark, [*pii_examples, *non_pii_texts])
    ).collect():
        actual = [(span.kind, row.text[span.start : span.end]) for span in row.personal]
        assert actual == ([pii_examples[row.text]] if row.text in pii_examples else [])


def test_handles_edge_case_rows(spark):
    email = "ann@example.org"
    adversarial_texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + "(" * 200_000,
    ]
    rows = [(1, email), (1, email), (1, "none"), (None, email), (2, None), (3, "")]
    rows += [
        (4, f"{email} " * 5_000),
        (5, "a@b" + ".c" * 100_000),
        *((6, text) for text in adversarial_texts),
    ]
    docs = corpus.with_conflicting_columns(create_df(spark, corpus.DOCS_SCHEMA, rows))
    actual = find_personal_data(docs).collect()
    expected_counts = [
        (1, 1),
        (1, 1),
        (1, 0),
        (None, 1),
        (2, 0),
        (3, 0),
        (4, 5_000),
        (5, 1),
        *[(6, 0)] * 4,
    ]
    assert to_multiset(
        (row.doc_id, len(row.personal)) for row in actual
    ) == to_multiset(expected_counts)
    corpus.assert_conflicting_columns_preserved(actual)
    assert find_personal_data(docs.limit(0)).isEmpty()


def test_estimates_reliabilities_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracy, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimated == pytest.approx(accuracy, abs=0.02)


def test_personal_data_job_hashes_rule_based_spans(spark, small_book):
    docs = jobs.read_table(spark, small_book, "documents")
    for row in (
        jobs.personal_data(spark, small_book).join(docs, "doc_id", "full").collect()
    ):
        spans = [":".join(map(str, span)) for span in reference_scan(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))

"""Tests for secret detection by format and estimated guess cost. All credentials are synthetic."""

import hashlib
import re
from functools import cache
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.helpers import create_df
from tests.llm import corpus
from tierline.llm import guess_cost, jobs
from tierline.llm.secret_scan import find_secrets, get_frequent_words
from tierline.llm.spans import redact_spans

RANKS = {word: rank for rank, word in enumerate(guess_cost.COMMON_PASSWORDS, 1)}
PASSWORD_PIECES = ["love", "Adm1n", "1999", "asdf", "aa", "x", "7", "!"]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_scan(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_fixed_format_spans_match_reference_scan(spark):
    rng = Random(4)
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "abc123",
        "AKIA",
        "X9" * 8,
    ]
    texts = ["".join(rng.choices([*fragments, "0f" * 11], k=14)) for _ in range(600)]
    texts += [
        None,
        "",
        "é" * 300_000 + " password=abcdef",
        "a" * 30_000,
        "token" + " " * 99_999,
    ]
    for row in find_secrets(corpus.documents(spark, texts)).collect():
        assert [s[:3] for s in row.secrets if s.kind != "credential"] == reference_scan(
            row.text
        )


def test_flags_only_hard_to_guess_values_as_credentials(spark):
    secret = "k7#Vq!2zR$p"
    positives = [
        f"pwd: {secret}",
        f"The password is {secret}.",
        f"run --passphrase '{secret}' now",
    ]
    positives += [
        f"db://app:{secret}@host/db",
        f"Bearer {secret}",
        f'"secret_key_id": "{secret}",',
    ]
    negatives = [
        "pwd: changeme",
        "pwd=xxxxxxxxxxxxxxxx",
        "pwd = qwertyuiop",
        "pwd=${DB_PWD_7X}",
    ]
    negatives += [
        "pwd: Summer2024",
        "The secret is perseverance.",
        "Perseverance, perseverance!",
    ]
    negatives += [secret]
    docs = corpus.documents(spark, positives + negatives)
    for row in find_secrets(docs, get_frequent_words(docs)).collect():
        assert [row.text[s.start : s.end] for s in row.secrets] == [secret] * (
            row.text in positives
        )


def test_redacts_edge_case_rows_and_preserves_columns(spark):
    text = f"é token = {'0123456789abcdef' * 2} and AKIA{'Q7' * 8}."
    docs = corpus.with_conflicting_columns(
        create_df(spark, corpus.DOCS_SCHEMA, [(1, text), (1, text), (None, None)])
    )
    scanned = find_secrets(docs.withColumn("secrets", lit(1)))
    rows = scanned.withColumn(
        "text", redact_spans(col("text"), col("secrets"))
    ).collect()
    assert [row.text for row in rows] == ["é [ASSIGN] and [ACCESS]."] * 2 + [None]
    corpus.assert_conflicting_columns_preserved(rows)
    assert find_secrets(docs.limit(0), get_frequent_words(docs.limit(0))).isEmpty()


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("dragon1987-06-21", ["word", "date"]),
        ("zxcvbnm,./monkey", ["walk", "word"]),
        ("x9!x9!x9!x9!", ["brute_force", "repeat"]),
        ("7kQ#p2Lz", ["brute_force"]),
    ],
)
def test_segments_values_into_expected_patterns(value, patterns):
    assert [
        s.pattern for s in guess_cost.find_min_cost_segments(value, RANKS)
    ] == patterns


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(PASSWORD_PIECES), max_size=7))
def test_segmentation_minimizes_guess_cost(fragments):
    value = "".join(fragments)
    patterns = list(guess_cost.iter_patterns_by_start(value, RANKS))
    bits_per_char = guess_cost.brute_force_bits

    @cache
    def min_suffix_cost(start):
        if start == len(value):
            return 0
        brute_force_steps = [
            (end, (end - start) * bits_per_char(value))
            for end in range(start + 1, len(value) + 1)
        ]
        steps = brute_force_steps + [
            (segment.end, segment.bits) for segment in patterns[start]
        ]
        return guess_cost.SEGMENT_BITS + min(
            bits + min_suffix_cost(end) for end, bits in steps
        )

    assert guess_cost.guess_bits(value, RANKS) == pytest.approx(min_suffix_cost(0))


def test_secret_scan_job_hashes_fixed_format_spans(spark, small_book):
    docs = jobs.read_table(spark, small_book, "documents")
    for row in (
        jobs.secret_scan(spark, small_book).join(docs, "doc_id", "full").collect()
    ):
        spans = [":".join(map(str, span)) for span in reference_scan(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))

"""Test benchmark leak detection against a brute-force comparison of all item-document pairs."""

import re
import string
from random import Random

import pytest

from tests.helpers import to_multiset, create_df
from tests.llm import corpus
from tierline.llm import jobs
from tierline.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tierline.session import plan_text

ITEMS_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = rf"[^ \t-\r{re.escape(string.punctuation)}]+"


def find_leaks_brute_force(docs, items, threshold_percent=80):
    shingled_items = [
        (item_id, corpus.get_shingles(text, 5, WORD_PATTERN)) for item_id, text in items
    ]
    for width in {
        len(shingle) for _, item_shingles in shingled_items for shingle in item_shingles
    }:
        for doc_id, text in docs:
            doc_shingles = corpus.get_shingles(text, width, WORD_PATTERN)
            for item_id, item_shingles in shingled_items:
                overlap = sum(
                    len(shingle) == width for shingle in item_shingles & doc_shingles
                )
                if overlap and 100 * overlap >= threshold_percent * len(item_shingles):
                    yield doc_id, item_id, overlap, len(item_shingles)


def generate_contaminated_corpus():
    """Generate documents quoting items of varied length: in full, truncated or split by filler."""
    rng = Random(2)
    items = [corpus.words(size, size) for size in (2, 4, 5, 6, 12, 13, 21, 40, 75, 300)]
    texts = [
        corpus.generate_text(50_000, "long") + " " + " ".join(items[4]).upper() + "!",
        None,
        "",
        "?!",
    ]
    for i in range(150):
        item = rng.choice(items)
        filler = corpus.words(rng.randrange(300), -1000 - i)
        quoted = item[: round(len(item) * rng.uniform(0.6, 1.3))]
        mid = len(item) // 2
        gap = corpus.words(200, "between") * (i % 3 == 0)
        texts.append(
            ", ".join([*filler[:40], *quoted[:mid], *gap, *quoted[mid:], *filler[40:]])
        )
    return list(enumerate(texts)), [
        *enumerate(map(" ".join, items)),
        (90, None),
        (91, "..."),
    ]


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 2_500], ids=["one_block", "several_blocks"]
)
def test_leaks_match_brute_force(spark, block_bytes):
    docs, items = generate_contaminated_corpus()
    tables = create_df(spark, corpus.DOCS_SCHEMA, docs), create_df(
        spark, ITEMS_SCHEMA, items + items
    )
    leaks = find_leaks(*tables, ContainmentConfig(block_bytes=block_bytes))
    actual = leaks.select("doc_id", "item_id", "shared", "item_shingles").collect()
    assert 50 < len(actual) < 140
    assert to_multiset(actual) == to_multiset(find_leaks_brute_force(docs, items))


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 400], ids=["one_block", "several_blocks"]
)
def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark, block_bytes):
    config = ContainmentConfig(block_bytes=block_bytes)
    item = corpus.generate_text(20, 1)
    clean = corpus.generate_text(30, 2)
    rows = [
        (1, item),
        (1, clean),
        (None, item),
        (None, clean),
        (2, item),
        (2, item),
        (3, None),
    ]
    docs = corpus.with_conflicting_columns(create_df(spark, corpus.DOCS_SCHEMA, rows))
    items = create_df(spark, ITEMS_SCHEMA, [(8, item), (None, item)])
    flags = (
        flag_contaminated(docs, items, config)
        .select("doc_id", "contaminated")
        .collect()
    )
    clean_rows = drop_contaminated(docs, items, config).collect()
    assert to_multiset(flags) == to_multiset(
        (doc_id, text == item) for doc_id, text in rows
    )
    assert to_multiset(row[:2] for row in clean_rows) == to_multiset(
        row for row in rows if row[1] != item
    )
    corpus.assert_conflicting_columns_preserved(clean_rows)


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 300], ids=["one_block", "several_blocks"]
)
def test_item_ids_are_deduplicated_per_document(spark, block_bytes):
    first = corpus.generate_text(14, 1)
    second = corpus.words(14, 2)
    item_rows = [
        ("quiz/2", first),
        ("quiz/2", first.upper()),
        ("quiz/1", " ".join(second)),
    ]
    docs = corpus.documents(
        spark, [" ".join([first, *second[1:]]), " ".join(second[1:]), "clean"]
    )
    items = create_df(spark, "item_id string, text string", item_rows)
    flags = flag_contaminated(docs, items, ContainmentConfig(block_bytes=block_bytes))
    assert sorted(flags.collect()) == [
        (0, True, ["quiz/1", "quiz/2"], 1.0),
        (1, True, ["quiz/1"], 0.9),
        (2, False, [], 0.0),
    ]


@pytest.mark.parametrize("operator", [find_leaks, flag_contaminated, drop_contaminated])
def test_plan_scans_corpus_once_without_joins(spark, small_book, operator):
    docs, items = (
        jobs.read_table(spark, small_book, name) for name in ("documents", "benchmark")
    )
    plan = plan_text(operator(docs, items))
    assert (
        plan.count("FileScan"),
        plan.count("ArrowEvalPython"),
        plan.count("Join"),
    ) == (1, 1, 0)


def test_handles_empty_documents_or_benchmark(spark):
    docs = corpus.documents(spark, ["a b c"])
    items = create_df(spark, ITEMS_SCHEMA, [(1, "a b c")])
    assert flag_contaminated(docs, items.limit(0)).collect() == [(0, False, [], 0.0)]
    assert drop_contaminated(docs.limit(0), items).isEmpty()


def test_job_flags_match_brute_force(spark, small_book):
    docs = (
        jobs.read_table(spark, small_book, "documents")
        .select("doc_id", "text")
        .collect()
    )
    leaks = list(
        find_leaks_brute_force(
            docs, jobs.read_table(spark, small_book, "benchmark").collect()
        )
    )
    flags = jobs.decontamination(spark, small_book).collect()
    assert leaks and len(flags) == len(docs)
    assert to_multiset(
        (r.doc_id, item) for r in flags for item in r.item_ids
    ) == to_multiset(x[:2] for x in leaks)

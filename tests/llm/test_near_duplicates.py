"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import to_multiset, create_df
from tests.llm import corpus
from tierline.llm import jobs, near_duplicates
from tierline.llm.arrays import Ragged, mix64
from tierline.llm.near_duplicates import (
    JaccardSimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tierline.llm.shingles import build_shingle_sets
from tierline.llm.sketches import (
    EMPTY_BIN,
    intersection_sizes,
    compute_similarity_sketches,
)
from tierline.llm.tiles import assign_tiles


def generate_near_duplicates():
    """Generate near-threshold copies, a chain of overlapping texts, a shared passage and edge cases."""
    rng, texts = Random(1), []
    for seed, num_copies in enumerate([90, 8, 3]):
        for copy_index in range(num_copies):
            edited_words = corpus.words(100, seed)
            for position in rng.sample(range(100), rng.randrange(4)):
                edited_words[position] = f"edit{copy_index % 30}"
            texts.append(" ".join(edited_words))
    chain_words = corpus.words(400, "chain")
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    passage = corpus.generate_text(60, "passage")
    texts += [
        f"{passage} {corpus.generate_text(rng.randrange(1, 30), 100 + n)}"
        for n in range(60)
    ]
    large_text = corpus.generate_text(60_000, "huge")
    edge_cases = [
        None,
        "",
        " \n\t",
        "One Two",
        "one\ttwo ",
        "É",
        "é",
        "a " * 50,
        "A " * 9,
        "x" * 99_999,
    ]
    texts += [
        large_text,
        large_text + " more",
        large_text[:200_000],
        *edge_cases,
        *texts[:5],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "block_documents", [256, 7], ids=["whole_buckets", "crowded_buckets"]
)
def test_groups_match_brute_force_comparison(spark, block_documents):
    texts = generate_near_duplicates()
    shingles = [corpus.get_shingles(text, 5) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 9 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    components = corpus.find_connected_components(range(len(shingles)), edges)
    docs = corpus.documents(spark, texts)
    actual = group_near_duplicates(
        docs, JaccardSimilarityConfig(block_documents=block_documents)
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (n, len(shingles[n]), components[n], components[n] == n) for n in components
    )


def test_similarity_threshold_is_inclusive_and_exact(spark):
    base_words = corpus.words(100, 1)
    other_words = corpus.words(100, 2)
    texts = [
        " ".join(words)
        for words in (base_words, base_words[:80], other_words, other_words[:79])
    ]
    groups = group_near_duplicates(
        corpus.documents(spark, texts), JaccardSimilarityConfig(shingle_words=1)
    )
    assert [row.component_id for row in sorted(groups.collect())] == [0, 0, 2, 3]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = corpus.generate_text(50, 1)
    rows = [
        (4, text),
        (2, text),
        (2, text),
        (3, text + " end"),
        (None, text),
        (7, None),
        (8, ""),
    ]
    docs = corpus.with_conflicting_columns(create_df(spark, corpus.DOCS_SCHEMA, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(row[:2] for row in deduplicated.collect()) == to_multiset(
        [(2, text), (None, text), *rows[-2:]]
    )
    corpus.assert_conflicting_columns_preserved(deduplicated.collect())


def test_texts_sharing_a_doc_id_are_not_compared_in_one_batch(spark, monkeypatch):
    def checked_intersection_sizes(sets):
        assert len(sets) <= 2
        return intersection_sizes(sets)

    monkeypatch.setattr(
        near_duplicates, "intersection_sizes", checked_intersection_sizes
    )
    rows = [(0, corpus.generate_text(50, n)) for n in range(600)]
    rows += [(n, corpus.generate_text(50, n) + " end") for n in (1, 2, 700)]
    groups = group_near_duplicates(create_df(spark, corpus.DOCS_SCHEMA, rows)).select(
        "doc_id", "component_id"
    )
    assert to_multiset(groups.collect()) == to_multiset(
        [(0, 0)] * 600 + [(1, 0), (2, 0), (700, 700)]
    )


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(corpus.documents(spark, [])).isEmpty()


def test_near_dedup_job_matches_reference_sql(spark, small_book):
    corpus.assert_matches_sql(spark, jobs.near_dedup, small_book, "documents")


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abAé\0 \n\x0b\x1c\xa0", max_size=60), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = build_shingle_sets([text.encode() for text in texts], width)
    unhashed = [corpus.get_shingles(text, width) for text in texts]
    overlaps = intersection_sizes(hashed)
    assert hashed.sizes.tolist() == list(map(len, unhashed))
    assert all(
        overlaps[a, b] == len(unhashed[a] & unhashed[b])
        for a, b in combinations(range(len(unhashed)), 2)
    )


@pytest.mark.parametrize("third", [1, 10, 1000])
def test_sketches_are_dense_unbiased_and_within_minhash_variance(third):
    num_pairs, sketch_size = 300, 128
    elements = mix64(np.arange(num_pairs * 3 * third, dtype=np.uint64)).reshape(
        num_pairs, -1
    )
    left, right = (
        compute_similarity_sketches(
            Ragged(side.ravel(), np.arange(num_pairs + 1) * 2 * third), sketch_size
        )
        for side in (elements[:, : 2 * third], elements[:, third:])
    )
    estimates = (left == right).mean(axis=1)
    assert (left != EMPTY_BIN).all()
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.var() < 1.2 * (1 / 3) * (2 / 3) / sketch_size


def test_tiles_cover_each_pair_once_except_within_largest_component(spark):
    components = {member: 1 if member < 80 else None for member in range(100)}
    rows = [(0, member, component, 1) for member, component in components.items()]
    members = create_df(spark, "bucket int, member int, clan int, load int", rows)
    tiles = {}
    for row in assign_tiles(members, "member", 10).collect():
        tiles.setdefault((row.low_block, row.high_block), []).append(row)
    compared_pairs = [
        (a.member, b.member)
        for (low, high), tile in tiles.items()
        for a, b in combinations(sorted(tile, key=lambda row: row.member), 2)
        if low == high or a.block != b.block
    ]
    assert to_multiset(compared_pairs) == to_multiset(
        pair for pair in combinations(components, 2) if pair[1] >= 80
    )
    assert max(map(len, tiles.values())) < 40

"""Test that recurring lines, exact or templated, are removed and prose is preserved."""

from tests.helpers import to_multiset, create_df
from tests.llm import corpus
from tierline.llm import jobs
from tierline.llm.line_templates import drop_recurring_lines


def generate_boilerplate(page):
    """Generate synthetic boilerplate lines whose variable fields differ per page."""
    name = corpus.generate_text(1, 900 + page)
    day = ("Monday", "Tuesday", "Friday")[page % 3]
    return [
        "All rights reserved." if page % 2 else "  All  rights\treserved.\r",
        f"Page {page} of 40",
        f"2024-01-{page:02d} INFO request {page * 77} took {page}ms",
        f"This comment was written by {name} on {day} and has not been edited since",
        f"Write to {name}@example.org or see https://example.org/{name}",
    ]


def test_removes_templated_lines_and_preserves_prose(spark, either_size):
    prose = [
        [
            corpus.generate_text(12, n),
            "",
            f"This comment was {corpus.generate_text(11, 100 + n)}",
            f"{n} {n + 1}",
        ]
        for n in range(12)
    ]
    texts = [
        "\n".join([*prose[n][:2], *generate_boilerplate(n), *prose[n][2:]])
        for n in range(12)
    ]
    cleaned = drop_recurring_lines(corpus.documents(spark, texts)).collect()
    assert to_multiset(cleaned) == to_multiset(
        (n, "\n".join(prose[n]), 9, 5) for n in range(12)
    )


def test_detects_templates_with_variable_leading_token(spark, either_size):
    # Synthetic notice templates, plus sentences that share only a few words after their first three.
    templates = (
        "{} liked this post and shared it with friends",
        "User {} has signed in to the portal from {} with a new device",
        "Posted by {} under general announcements",
    )
    prose = [
        f"{corpus.generate_text(3, n)} signed in to {corpus.generate_text(8, 50 + n)}"
        for n in range(12)
    ]
    texts = [
        "\n".join(
            [
                line,
                *(template.format(*corpus.words(2, 100 + n)) for template in templates),
            ]
        )
        for n, line in enumerate(prose)
    ]
    cleaned = drop_recurring_lines(corpus.documents(spark, texts)).collect()
    assert to_multiset(cleaned) == to_multiset(
        (n, line, 4, 3) for n, line in enumerate(prose)
    )


def test_handles_edge_case_rows(spark):
    footer = "Subscribe to our letter"
    rare_line = "seen in only two texts"
    long_text = "\n".join(corpus.generate_text(4, n) for n in range(20_000))
    cases = [
        (1, None, None, 0, 0),
        (2, "", "", 1, 0),
        (3, footer, "", 1, 1),
        (3, f"{footer}\n{rare_line}\n{footer}\n", f"{rare_line}\n", 4, 2),
        (None, f"{rare_line}\n{footer}", rare_line, 2, 1),
        (4, f"{long_text}\n{footer}", long_text, 20_001, 1),
        (5, "echo\necho\necho\necho", "echo\necho\necho\necho", 4, 0),
        *[(doc_id, "a copied text", "a copied text", 1, 0) for doc_id in (6, 6, 7, 8)],
        *[
            (9, f"It is a {noun}", f"It is a {noun}", 1, 0)
            for noun in ("cat", "dog", "cow")
        ],
    ]
    docs = corpus.with_conflicting_columns(
        create_df(spark, corpus.DOCS_SCHEMA, [case[:2] for case in cases])
    )
    cleaned = drop_recurring_lines(docs).collect()
    assert to_multiset(
        (r.doc_id, r.text, r.n_lines, r.n_dropped) for r in cleaned
    ) == to_multiset((doc_id, *expected) for doc_id, _, *expected in cases)
    corpus.assert_conflicting_columns_preserved(cleaned)
    assert drop_recurring_lines(docs.limit(0)).isEmpty()


def test_job_drops_recurring_lines_and_keeps_lines_with_rare_prefixes(
    spark, small_book
):
    docs = dict(
        jobs.read_table(spark, small_book, "documents")
        .select("doc_id", "text")
        .collect()
    )
    lines = [line for text in set(docs.values()) for line in set(text.split("\n"))]
    line_counts = to_multiset([line] for line in lines)
    prefix_counts = to_multiset(line.split()[:3] for line in lines)
    for row in jobs.line_dedup(spark, small_book).collect():
        before, after = docs[row.doc_id].split("\n"), row.text.splitlines()
        assert all(line_counts[line,] < 3 for line in after if line.strip())
        assert all(
            prefix_counts[tuple(line.split()[:3])] >= 3
            for line in before
            if line not in after
        )
        assert (row.n_lines, row.n_dropped) == (len(before), len(before) - len(after))

"""Synthetic text, small DataFrames and assertion helpers for the corpus tests."""

import re
from random import Random
from string import ascii_lowercase

import duckdb
from pyspark.sql.functions import create_map, lit

from tests.helpers import to_multiset, create_df
from tierline.statements import get_job_statement

DOCS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus some that need quoting.
INTERNAL_COLUMN_NAMES = (
    "key row place found lines numbers spans decision prediction words lot plan chosen bucket "
    "before range count value kind draw leaks col copy group doc _salt a.b"
).split()


def words(count, seed, alphabet=ascii_lowercase):
    rng = Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(count)]


def generate_text(count, seed, alphabet=ascii_lowercase):
    return " ".join(words(count, seed, alphabet))


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df):
    """Add columns that collide with the operators' internal names, plus an unhashable map."""
    extra_columns = {name: lit(name) for name in INTERNAL_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit("v"))})


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def get_shingles(text, width, word_pattern=r"[^ \t-\r]+"):
    tokens = re.findall(word_pattern, (text or "").encode().lower().decode())
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + width]) for start in starts}


def find_connected_components(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_matches_sql(spark, job, data_dir, table):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.execute(get_job_statement(job))
        columns = [column[0] for column in expected.description]
        rows = expected.fetchall()
    result_df = job(spark, data_dir)
    assert result_df.columns == columns
    assert to_multiset(result_df.collect()) == to_multiset(rows)

"""Boilerplate line removal by log template mining, using only DataFrame functions.

The parse tree follows Drain (He et al., 2017): a line is routed to a leaf by its token count, then
by each of its leading tokens. Drain merges the lines of a leaf sequentially, which is
order-dependent and requires the whole leaf in one partition. This module uses token frequencies
instead: a token's support is the number of distinct lines in the leaf that have it at the same
position, and a token with much lower support than most of its line is a variable field. Support
counts are additive, so a leaf of any size can be distributed across the cluster.

A leading token can itself be a variable field, such as a username, which would split the lines of
one template across many leaves. Each line is therefore also routed through a wildcard branch, which
skips the leading tokens and uses the same number of following tokens. Either leaf can yield a
template.

Only line hashes are shuffled, except for the few lines whose leaf contains multiple distinct lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    cume_dist,
    length,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from tierline.functions.values import make_unique_column_name
from tierline.llm.frames import among, lookup, row_key, join_findings
from tierline.operators.skew import salted_join
from tierline.scratch import materialize

WILDCARD = "<*>"

# Email addresses, URLs and tokens containing a digit are masked before support is counted.
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S++"
_MASKING_PREFILTER_PATTERN = r"[\t-\r/-9@]"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for line parsing and boilerplate detection.

    The tree has one level for the token count and one for each of the ``leading_tokens``. A line is
    generalised only if at least ``percent`` of its tokens and ``min_fixed_chars`` characters remain
    fixed, which avoids matching short sentences that share a few common words. A template is
    recurring if it appears in at least ``min_documents`` distinct texts.
    """

    leading_tokens: int = 3
    percent: int = 70
    min_fixed_chars: int = 16
    min_documents: int = 3


def drop_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Remove lines with a recurring template from ``text``; add ``n_lines`` and ``n_dropped``.

    Texts are split on line feeds, and retained lines keep their exact content and order. Blank
    lines are always kept. A null text stays null and has no lines. Duplicate texts count as one
    document, as do repeated lines within a text, so neither makes a line boilerplate. The output
    has one row per input row, even if ``doc_id`` is null or duplicated.
    """
    parsed_df = _parse_lines(docs, config)
    lines_df = materialize(parsed_df.drop("shape"))
    leaves = posexplode(array("own_leaf", "wildcard_leaf")).alias("branch", "leaf")
    mixed_leaves_df = (
        lines_df.select("shape_id", leaves)
        .groupBy("leaf")
        .agg(
            count("*").alias("lines"),
            (F.min("shape_id") < F.max("shape_id")).alias("mixed"),
        )
        .where(col("mixed") & (col("lines") >= config.min_documents))
    )
    candidates_df = among(
        parsed_df.select("shape", leaves), col("leaf"), mixed_leaves_df.select("leaf")
    )
    templates_df = materialize(
        _extract_templates(materialize(candidates_df.distinct()), config)
    )
    lines_df = lookup(lines_df, templates_df, ["shape_id"], "left").withColumn(
        "template_id", coalesce("template_id", "shape_id")
    )
    recurring_df = (
        lines_df.groupBy("template_id")
        .agg(count_distinct("row.text_hash").alias("documents"))
        .where(col("documents") >= config.min_documents)
    )
    boilerplate_df = among(
        lines_df, col("template_id"), recurring_df.select("template_id")
    )
    return _remove_lines(
        docs, boilerplate_df.groupBy("row").agg(collect_set("line_no"))
    )


def _parse_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return each non-blank line's ``shape`` (with obvious variables masked) and leaf hashes."""
    line = col("line")
    normalised = col("spaced")
    masked = col("masked")
    needs_cleanup = col("may_vary") | line.contains("  ")
    n_tokens = size("tokens")
    depth = config.leading_tokens
    wildcard_leaf = xxhash64(
        n_tokens, lit(WILDCARD), F.slice("tokens", depth + 1, depth)
    )
    return (
        docs.select(row_key().alias("row"), "text")
        .select("row", posexplode(split("text", "\n")).alias("line_no", "line"))
        .withColumn("may_vary", line.rlike(_MASKING_PREFILTER_PATTERN))
        .where(line.rlike(r"\S"))
        .withColumn(
            "spaced",
            trim(
                when(needs_cleanup, regexp_replace(line, r"\s+", " ")).otherwise(line)
            ),
        )
        .withColumn(
            "masked",
            when(
                col("may_vary"),
                regexp_replace(normalised, _VARIABLE_TOKEN_PATTERN, WILDCARD),
            ),
        )
        # Lines with no fixed words, such as rows of numbers, stay unmasked and must match exactly.
        .withColumn("shape", when(masked.rlike(r"\p{L}"), masked).otherwise(normalised))
        .withColumn("tokens", split("shape", " "))
        .withColumn("shape_id", xxhash64("shape"))
        .select(
            "row",
            "line_no",
            "shape",
            "shape_id",
            xxhash64(n_tokens, F.slice("tokens", 1, depth)).alias("own_leaf"),
            # Lines with no tokens left to route by are grouped only with identical shapes.
            coalesce(when(n_tokens > depth, wildcard_leaf), "shape_id").alias(
                "wildcard_leaf"
            ),
        )
    )


def _extract_templates(shapes_df: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Map each ``shape_id`` to a ``template_id`` for every leaf that detects a variable field."""
    exploded_tokens = posexplode(split("shape", " ")).alias("place", "token")
    tokens_df = (
        shapes_df.withColumn("shape_id", xxhash64("shape"))
        .select("shape_id", "branch", "leaf", exploded_tokens)
        .withColumn("vote", xxhash64("leaf", "place", "token"))
        .drop("leaf")
    )
    support_df = (
        tokens_df.groupBy("vote").agg(count("*").alias("support")).where("support > 1")
    )

    # The baseline ("bar") is the minimum support among a line's top `percent` of tokens by support.
    line_window = Window.partitionBy("shape_id", "branch")
    support = col("support")
    reaches_percentile = (
        cume_dist().over(line_window.orderBy(support.desc())) >= config.percent / 100
    )
    field = when(2 * support > col("bar"), col("token")).otherwise(WILDCARD)
    ordered_fields = sort_array(collect_list(struct("place", "field")))["field"]
    return (
        salted_join(tokens_df, materialize(support_df), ["vote"], "left")
        .fillna(1, "support")
        .withColumn("completes_bulk", reaches_percentile)
        .withColumn(
            "bar", F.max(when(col("completes_bulk"), support)).over(line_window)
        )
        .where("bar > 1")
        .withColumn("field", field)
        .groupBy("shape_id", "branch")
        .agg(
            xxhash64(array_join(ordered_fields, " ")).alias("template_id"),
            F.sum(when(col("field") != WILDCARD, length("field"))).alias("fixed_chars"),
        )
        .where(col("fixed_chars") >= config.min_fixed_chars)
        .where("template_id != shape_id")
        .select("shape_id", "template_id")
        .distinct()
    )


def _remove_lines(docs: DataFrame, dropped_lines_df: DataFrame) -> DataFrame:
    dropped_col, lines_col = (
        make_unique_column_name(stem, docs.columns) for stem in ("numbers", "lines")
    )
    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    cleaned_text = array_join(
        transform(retained_indices, lambda i: col(lines_col)[i]), "\n"
    )
    outputs = {
        "text": when(col(dropped_col).isNull(), col("text")).otherwise(cleaned_text),
        "n_lines": zeroifnull(array_size(lines_col)).cast("bigint"),
        "n_dropped": zeroifnull(array_size(dropped_col)).cast("bigint"),
    }
    return (
        join_findings(docs, dropped_lines_df, dropped_col)
        .withColumn(lines_col, split("text", "\n"))
        .withColumns(outputs)
        .drop(dropped_col, lines_col)
    )

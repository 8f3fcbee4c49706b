"""Jobs that run each corpus operator on a full table with production settings.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding, label) and ``conversations`` (conv_id, turn,
role, text) as ``<table>.parquet``. Each job requires only the tables it reads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, crc32, lit, sha2

from tierline.llm.chat import format_conversations
from tierline.llm.decontamination import flag_contaminated
from tierline.llm.embeddings import group_similar_embeddings
from tierline.llm.language import fit_language_model, identify_languages
from tierline.llm.line_templates import drop_recurring_lines
from tierline.llm.mixing import MixConfig, assign_round_robin_weights, plan_mix
from tierline.llm.near_duplicates import JaccardSimilarityConfig, group_near_duplicates
from tierline.llm.pii import find_personal_data
from tierline.llm.pii_candidates import CERTAIN_KINDS
from tierline.llm.secret_scan import FORMAT_KINDS, find_secrets, get_frequent_words
from tierline.llm.sharding import assign_shards, stored_size
from tierline.llm.spans import count_spans, format_spans

SOURCE_WEIGHTS = (3, 1, 2)
TRAINING_MIX = MixConfig(budget=1.5, max_copies=2)
NUM_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set excluded from language model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~is_held_out()))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document and report original and removed line counts."""
    return drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the fixed-format ones."""
    docs = read_table(spark, data_dir, "documents")
    spans = col("secrets")
    fixed_format_spans = F.filter(spans, lambda span: span.kind.isin(*FORMAT_KINDS))
    return find_secrets(docs, get_frequent_words(docs)).select(
        "doc_id",
        *_summarize_spans(fixed_format_spans, FORMAT_KINDS, spans),
        array_max(spans["guess_bits"]).alias("max_guess_bits"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest assigning each document a slot in one of eight shards balanced by bytes."""
    docs = read_table(spark, data_dir, "documents")
    checksum = crc32(coalesce("text", lit("")))
    docs_with_metadata = docs.withColumns(
        {"size": stored_size(), "text_crc32": checksum}
    )
    return assign_shards(
        docs_with_metadata, SHARD_DIMENSIONS, shards=NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items and list the matching item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, items)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80% Jaccard similarity over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, JaccardSimilarityConfig(shingle_words=4))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""
    spans = col("personal")
    summary_cols = _summarize_spans(
        F.filter(spans, lambda span: span.certain), CERTAIN_KINDS, spans
    )
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *summary_cols
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings within each label at 0.98 cosine similarity and count their links."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to the training mix and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("copies") * col("size")).alias("taken")
    mix_plan = plan_mix(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), TRAINING_MIX
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as text, tokens and a loss mask using the tokenizer in TOKENIZER_DIR."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def _summarize_spans(
    base_spans: Column, kinds: Sequence[str], all_spans: Column
) -> list[Column]:
    return [
        *(count_spans(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(all_spans).alias("spans"),
    ]

"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded
sample: in each pass, tasks run FTRL over their shards from the same initial state, and Spark
averages the resulting states. Probabilities are calibrated by temperature scaling on a holdout set.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    col,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tierline.functions.values import make_unique_column_name
from tierline.llm.arrays import iter_text_slices, to_list_array, to_matrix, encode_utf8
from tierline.llm.frames import configure_arrow_batch_size
from tierline.llm.ftrl import FtrlOptimizer, fit_temperature, softmax
from tierline.llm.ngrams import FEATURES, count_ngrams, compute_tf_idf
from tierline.scratch import materialize

UNDETERMINED = "und"
# Every task holds the full model in memory, so models with more weights than this are rejected.
MAX_WEIGHTS = 1 << 26

_SHARD_BYTES = 4 << 20
_EXAMPLES_PER_STEP = 32
_EXCERPTS_PER_TEXT = 6
_MIN_EXCERPTS = 4_000
_EXCERPT_WORDS = (1, 2, 3, 4, 6, 9, 14, 24)
_CALIBRATE_ONE_IN, _MIN_TEXTS_TO_SPARE = 8, 24
_BIAS_INPUT = 0.2


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the language identification model.

    ``sample_rows`` limits the number of labelled texts used for training and calibration. Each
    language gets an equal quota, sampled by text hash; duplicate texts count once.
    """

    sample_rows: int = 20_000
    longest_ngram: int = 3
    passes: int = 3
    optimizer: FtrlOptimizer = FtrlOptimizer()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``weights`` has one row per entry in ``features``, followed by a bias row."""

    languages: tuple[str, ...]
    longest_ngram: int
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return a logit matrix with one row per text and one column per language."""
        logits = np.tile(_BIAS_INPUT * self.weights[-1].astype(float), (len(texts), 1))
        feature_slots = self.slots()
        for rows, chunk in iter_text_slices(texts):
            tf_idf = compute_tf_idf(chunk, self.longest_ngram, self.idf)
            slots = feature_slots[tf_idf.features]
            known = np.flatnonzero(slots >= 0)
            row_ids = tf_idf.rows[known]
            values = tf_idf.values[known]
            slots = slots[known]
            for lang_idx, weights in enumerate(self.weights.T):
                logits[rows, lang_idx] += np.bincount(
                    row_ids, values * weights[slots], len(chunk)
                )
        return logits

    def slots(self) -> np.ndarray:
        """Map each hashed feature to its row index in ``weights``, or -1 if it has none."""
        slots = np.full(FEATURES, -1)
        slots[self.features] = np.arange(len(self.features))
        return slots


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a language identification model using only the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are ignored. If no rows remain, the model has no
    languages. The result does not depend on how the input is partitioned.
    """
    configure_arrow_batch_size(labelled_df.sparkSession)
    labelled_df = labelled_df.where(col("lang").isNotNull() & _has_letter())
    labelled_df = labelled_df.select("text", "lang", xxhash64("text").alias("draw"))
    count_fn = partial(_count_document_frequencies, config.longest_ngram)
    counts_df = labelled_df.select("text").mapInArrow(
        count_fn, "feature bigint, documents bigint"
    )
    feature_counts = (
        counts_df.groupBy("feature").sum("documents").toArrow().sort_by("feature")
    )
    features, frequencies = (column.to_numpy() for column in feature_counts.columns)

    max_languages = MAX_WEIGHTS // (len(features) + 1)
    lang_stats = labelled_df.groupBy("lang").agg(
        F.count("*"), approx_count_distinct("draw")
    )
    lang_stats = sorted(lang_stats.limit(max_languages + 1).collect())
    if len(lang_stats) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages would not fit into a task"
        )
    text_counts = {
        language: distinct_count for language, _, distinct_count in lang_stats
    }

    idf = np.zeros(FEATURES, np.float32)
    idf[features] = 1 + np.log(
        (1 + sum(n_rows for _, n_rows, _ in lang_stats)) / (1 + frequencies)
    )
    initial_weights = np.zeros((len(features) + 1, len(text_counts)), np.float32)
    model = LanguageModel(
        tuple(text_counts), config.longest_ngram, idf, features, initial_weights
    )
    if len(text_counts) < 2:
        return model
    sample_df = _sample_per_language(labelled_df, text_counts, config.sample_rows)
    model = _fit_weights(model, sample_df.where("NOT spare"), config)
    return _calibrate_model(model, sample_df.where("spare"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only the full ``text``.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties resolve to the first language in code point order.
    """
    configure_arrow_batch_size(docs.sparkSession)
    pred_col = make_unique_column_name("prediction", docs.columns)
    outputs = {field: col(pred_col)[field] for field in ("lang_pred", "score")}
    return (
        docs.withColumn(pred_col, _predict_language(model))
        .withColumns(outputs)
        .drop(pred_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Texts that are null or have no letters are dropped. If the model has no languages, all other
    rows are kept.
    """
    if not model.languages:
        return docs.where(_has_letter())
    configure_arrow_batch_size(docs.sparkSession)
    pred_col = make_unique_column_name("prediction", docs.columns)
    is_allowed = col(pred_col)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    is_accepted = _has_letter() & is_allowed & (col(pred_col)["score"] >= min_score)
    return (
        docs.withColumn(pred_col, _predict_language(model))
        .where(is_accepted)
        .drop(pred_col)
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    if not model.languages:
        return unknown

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = softmax(model.logits(texts) / model.temperature)
        predictions = pa.array(model.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["lang_pred", "score"]
        )

    return when(_has_letter(), predict("text")).otherwise(unknown)


def _count_document_frequencies(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the documents containing each feature within one partition."""
    frequencies = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            np.add.at(frequencies, count_ngrams(texts, longest).features, 1)
    features = np.flatnonzero(frequencies)
    yield pa.record_batch({"feature": features, "documents": frequencies[features]})


def _sample_per_language(
    labelled_df: DataFrame, text_counts: dict[str, int], sample_rows: int
) -> DataFrame:
    """Sample each language by lowest ``draw``, adding ``label`` and the holdout flag ``spare``."""
    quota = max(1, sample_rows // len(text_counts))
    label = array_position(lit(list(text_counts)), col("lang")).cast("int") - 1
    # Prefilter each language to slightly more than its quota to bound the ranking window.
    sample_rates = lit([(1.2 * quota + 20) / count for count in text_counts.values()])
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    is_holdout = (col("rank") >= _MIN_TEXTS_TO_SPARE) & (
        col("rank") % _CALIBRATE_ONE_IN == 0
    )
    return materialize(
        labelled_df.select("text", "draw", label.alias("label"))
        .where(col("draw") / 2.0**64 + 0.5 <= sample_rates[col("label")])
        .distinct()
        .withColumn("rank", rank)
        .where(col("rank") <= quota)
        .select("text", "draw", "label", is_holdout.alias("spare"))
    )


def _fit_weights(
    model: LanguageModel, train_df: DataFrame, config: TrainingConfig
) -> LanguageModel:
    n_shards = math.ceil(
        train_df.agg(F.sum(octet_length("text"))).first()[0] / _SHARD_BYTES
    )
    shards = train_df.withColumn("shard", pmod("draw", lit(n_shards))).groupBy("shard")
    state = np.zeros((2, *model.weights.shape), np.float32)
    for epoch in range(config.passes):
        train_shard = _make_shard_trainer(model, config.optimizer, state, epoch)
        deltas_df = shards.applyInArrow(
            train_shard, "cell bigint, sums float, squares float"
        )
        totals = deltas_df.groupBy("cell").sum("sums", "squares").toArrow()
        indices, *deltas = (column.to_numpy() for column in totals.columns)
        state = state.copy()
        state.reshape(2, -1)[:, indices] += np.array(deltas) / n_shards
    weights = config.optimizer.weights(state)
    is_active = np.append(weights[:-1].any(axis=1), True)
    return replace(
        model, features=model.features[is_active[:-1]], weights=weights[is_active]
    )


def _make_shard_trainer(
    model: LanguageModel, optimizer: FtrlOptimizer, initial_state: np.ndarray, seed: int
):
    """Build a function that trains on a shard for one pass and returns optimizer state deltas."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        examples = _build_training_examples(
            encode_utf8(shard["text"]), shard["label"].to_pylist(), seed
        )
        state = initial_state.copy()
        slots = model.slots()
        bias_idx = len(model.features)
        for offset in range(0, len(examples), _EXAMPLES_PER_STEP):
            texts, labels = zip(*examples[offset : offset + _EXAMPLES_PER_STEP])
            tf_idf = compute_tf_idf(list(texts), model.longest_ngram, model.idf)
            known = tf_idf.values > 0
            features, columns = np.unique(
                slots[tf_idf.features[known]], return_inverse=True
            )
            inputs = np.zeros((len(texts), len(features) + 1), np.float32)
            inputs[tf_idf.rows[known], columns], inputs[:, -1] = (
                tf_idf.values[known],
                _BIAS_INPUT,
            )
            optimizer.learn(
                state, np.append(features, bias_idx), inputs, np.array(labels)
            )
        sums, squares = (state - initial_state).reshape(2, -1)
        changed = np.flatnonzero(sums)
        return pa.table(
            {"cell": changed, "sums": sums[changed], "squares": squares[changed]}
        )

    return train_shard


def _build_training_examples(
    texts: list[bytes], labels: list[int], seed: int
) -> list[tuple[bytes, int]]:
    """Augment the texts with random excerpts so the model handles short inputs, then shuffle."""
    rng = np.random.default_rng(seed)
    n_excerpts = max(_EXCERPTS_PER_TEXT, math.ceil(_MIN_EXCERPTS / len(texts)))
    examples = list(zip(texts, labels))
    for text, label in zip(texts, labels):
        words = text.split()
        starts = rng.integers(len(words), size=n_excerpts)
        ends = starts + rng.choice(_EXCERPT_WORDS, n_excerpts)
        examples += [
            (b" ".join(words[start:end]), label) for start, end in zip(starts, ends)
        ]
    return [examples[index] for index in rng.permutation(len(examples))]


def _calibrate_model(model: LanguageModel, holdout_df: DataFrame) -> LanguageModel:
    @arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return to_list_array(model.logits(texts))

    scored = holdout_df.select(
        compute_logits("text").alias("logits"), "label"
    ).toArrow()
    if not len(scored):
        return model
    temperature = fit_temperature(
        to_matrix(scored["logits"]), scored["label"].to_numpy()
    )
    return replace(model, temperature=temperature)

"""PII detection with weak supervision. Texts and spans are processed with DataFrame functions only.

Regex, gazetteer and context labelers vote on every candidate span. Expectation-maximisation
estimates each labeler's reliability from their agreement (Dawid and Skene, 1979), which turns the
votes into soft labels. These train a logistic span classifier that also uses the value's shape,
words and context as features, so it generalises to spans where the labelers are uncertain.

Spark aggregates all candidates into one count per vote pattern, of which there are at most
``3 ** labelers``. Only those counts and a bounded sample of labelled spans are collected.
"""

import json
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    exp,
    from_json,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    xxhash64,
)

from tierline.functions.values import make_unique_column_name
from tierline.llm.frames import row_key, join_findings
from tierline.llm.pii_candidates import (
    PII_KINDS,
    find_candidate_spans,
    build_labeler_votes,
)
from tierline.scratch import materialize

_NUM_FEATURES = 1 << 13
# Prior accuracy of each labeler, and the weight of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
_RELIABILITY_RANGE = (0.5, 0.99)
_EM_STEPS = 100
# The soft label of a candidate on which every labeler abstains.
_UNSUPPORTED = 0.1
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3
_PENALTY = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and the classifier's weight for each hashed feature."""

    reliabilities: dict[str, float]
    weights: list[float]

    def probability(self, features: Column) -> Column:
        """Return the predicted probability that a span with these features is PII."""
        weights = from_json(lit(json.dumps(self.weights)), "array<double>")
        logit = aggregate(features, lit(0.0), lambda acc, index: acc + weights[index])
        return 1 / (1 + exp(-logit))


def find_personal_data(
    docs: DataFrame,
    min_probability: float = 0.65,
    sample_rows: int = 20_000,
    model: SpanModel | None = None,
) -> DataFrame:
    """Add ``personal``: spans of ``kind``, ``start``, ``end``, ``certain`` and ``probability``.

    Email addresses are ``certain`` and always reported, as are IP addresses, card numbers and
    international phone numbers that pass validation. Other candidates are reported if they score
    at least ``min_probability``. Offsets are in code points. Spans are ordered by kind as in
    ``PII_KINDS``, then by start; spans of different kinds may overlap. If no ``model`` is given,
    one is fitted on these documents, training the classifier on at most ``sample_rows`` spans.

    Texts are scanned in full. A null or empty text has no spans. Each input row produces one
    output row, even if its ``doc_id`` is null or duplicated.
    """
    candidates = build_candidate_table(docs)
    model = model or fit_span_model(candidates, sample_rows)
    kind_name = lit([kind.name for kind in PII_KINDS])[col("kind")]
    span = struct(
        kind_name.alias("kind"), "start", "end", "certain", "probability"
    ).alias("span")
    findings = (
        candidates.withColumn("probability", model.probability(col("features")))
        .where(col("certain") | (col("probability") >= min_probability))
        .groupBy("row")
        .agg(sort_array(collect_list(struct("kind", span)))["span"])
    )
    spans_col = make_unique_column_name("spans", docs.columns)
    joined = join_findings(docs, findings, spans_col)
    return joined.withColumn("personal", coalesce(spans_col, array())).drop(spans_col)


def build_candidate_table(docs: DataFrame) -> DataFrame:
    """Materialize the documents' candidate spans with their ``votes`` and ``features``."""
    votes = build_labeler_votes()
    return materialize(
        find_candidate_spans(docs.select(row_key().alias("row"), "text"))
        .withColumns(votes)
        .withColumns(
            {"votes": array(*votes), "features": _extract_features(list(votes))}
        )
        .select("row", "kind", "start", "end", "certain", "votes", "features")
    )


def fit_span_model(candidates: DataFrame, sample_rows: int = 20_000) -> SpanModel:
    """Estimate reliabilities from all candidates, then train on ``sample_rows`` distinct ones.

    The sample is stratified by kind with equal quotas. With no candidates, the priors are kept.
    """
    labeler_names = list(build_labeler_votes())
    pattern_counts = sorted(candidates.groupBy("votes").count().collect())
    reliabilities = estimate_reliabilities(
        np.array([votes for votes, _ in pattern_counts]).reshape(
            -1, len(labeler_names)
        ),
        np.array([count for _, count in pattern_counts]),
    )
    examples = materialize(candidates.select("kind", "votes", "features").distinct())
    sort_keys = (xxhash64("features"), "features")
    quota = max(1, sample_rows // len(PII_KINDS))
    strata = [
        examples.where(col("kind") == kind).orderBy(*sort_keys).limit(quota)
        for kind in range(len(PII_KINDS))
    ]
    sample = sorted(reduce(DataFrame.union, strata).collect())
    weights = np.zeros(_NUM_FEATURES)
    if sample:
        labels = compute_soft_labels(
            np.array([row.votes for row in sample]), reliabilities
        )
        weights = _fit_logistic_regression(
            np.array([row.features for row in sample]), labels
        )
    return SpanModel(
        dict(zip(labeler_names, reliabilities.tolist())), weights.round(5).tolist()
    )


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate by EM the accuracy of each labeler (a column of +1, -1 and 0) when it votes."""
    reliabilities = np.full(patterns.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ (patterns != 0) + _PRIOR_VOTES
    for _ in range(_EM_STEPS):
        posterior = compute_soft_labels(patterns, reliabilities)[:, None]
        correct_votes = counts @ (
            (patterns > 0) * posterior + (patterns < 0) * (1 - posterior)
        )
        accuracy = (correct_votes + _PRIOR_RELIABILITY * _PRIOR_VOTES) / total_votes
        reliabilities = np.clip(accuracy, *_RELIABILITY_RANGE)
    return reliabilities


def compute_soft_labels(patterns: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the posterior probability that the span is PII for each row of votes."""
    log_odds = patterns @ np.log(reliabilities / (1 - reliabilities))
    return np.where(patterns.any(axis=1), _sigmoid(log_odds), _UNSUPPORTED)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression with AdaGrad. Each example is a row of feature indices."""
    weights = np.zeros(_NUM_FEATURES)
    sum_sq_gradients = np.ones(_NUM_FEATURES)
    for _ in range(_TRAINING_STEPS):
        errors = np.repeat(
            _sigmoid(weights[features].sum(axis=1)) - labels, features.shape[1]
        )
        gradient = (
            np.bincount(features.ravel(), errors, _NUM_FEATURES) + _PENALTY * weights
        )
        sum_sq_gradients += gradient * gradient
        weights -= _LEARNING_RATE * gradient / np.sqrt(sum_sq_gradients)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _extract_features(labelers: list[str]) -> Column:
    """Return a span's hashed feature indices. All but the individual votes are crossed with kind."""
    value = lower("value")
    word = r"(?<!\p{L})(\p{L}++)"
    shape = regexp_replace(regexp_replace(value, r"\p{L}+", "a"), "[0-9]", "0")
    first_words = [regexp_extract(text, word, 1) for text in (value, lower("after"))]
    last_words = [
        regexp_extract(t, word + r"\P{L}*+$", 1) for t in (value, lower("before"))
    ]
    features = [lit(""), array(*labelers), shape, *first_words, *last_words]
    hashes = [
        xxhash64("kind", lit(index), feature) for index, feature in enumerate(features)
    ]
    hashes += [xxhash64(lit(name), name) for name in labelers]
    return array(*(pmod(hashed, lit(_NUM_FEATURES)).cast("int") for hashed in hashes))

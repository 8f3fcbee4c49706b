"""Scorecards: logistic regression on categorical features, stored as a table of points.

Identical training examples are aggregated in a single pass over the data. MLlib then trains on the
weighted rows, which gives the same fit as the raw examples. Scoring is a column expression.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    from_json,
    lit,
    try_element_at,
)

from tierline.functions.values import fill_null
from tierline.scratch import materialize
from tierline.session import run_concurrently, create_small_df

BASE = "(base)"

_RIDGE = 1e-3
# Weight of a 50/50 pseudo-observation, which ensures a fit exists even if an outcome never occurs.
_PRIOR_WEIGHT = 0.02


@dataclass(frozen=True)
class Scorecard:
    """The log-odds contribution (points) of each trait to each outcome.

    A trait is a category encoded as ``feature=value``. Null is its own category, and the intercept
    ``(base)`` applies to every row. Each trait seen in training has points; unseen traits score 0.
    """

    points: dict[str, dict[str, float]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        outcomes: Mapping[str, Column],
    ) -> "Scorecard":
        """Fit one logistic regression on the feature columns for each named boolean outcome."""
        labels = {name: f"share_{index}" for index, name in enumerate(outcomes)}
        rates = (
            (count_if(outcomes[n]) / count("*")).alias(labels[n]) for n in outcomes
        )
        counts = (
            train_df.groupBy(*features)
            .agg(count("*").alias("weight"), *rates)
            .select(
                array(*map(_encode_feature, features)).alias("traits"),
                "weight",
                *labels.values(),
            )
        )
        prior = train_df.sparkSession.range(0, 1, numPartitions=1).select(
            *map(lit, [[BASE], _PRIOR_WEIGHT, *(0.5 for _ in outcomes)])
        )
        counts = materialize(counts.union(prior).hint("rebalance"))
        distinct_traits = counts.select(explode("traits")).distinct()
        vocabulary = sorted(trait for (trait,) in distinct_traits.collect())
        encoder = CountVectorizerModel.from_vocabulary(vocabulary, "traits", "features")
        encoded = encoder.transform(counts)

        def fit_outcome(label: str) -> dict[str, float]:
            unpivot = f"stack(2, 1, weight * {label}, 0, weight * (1 - {label})) AS (label, weight)"
            regression = LogisticRegression(
                weightCol="weight", regParam=_RIDGE, family="binomial"
            )
            model = regression.fit(
                encoded.selectExpr("features", unpivot).where("weight > 0")
            )
            points = dict(zip(vocabulary, model.coefficients.tolist(), strict=True))
            return points | {BASE: model.intercept}

        fit_jobs = (partial(fit_outcome, label) for label in labels.values())
        return cls(
            dict(
                zip(
                    outcomes,
                    run_concurrently(train_df.sparkSession, *fit_jobs),
                    strict=True,
                )
            )
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scorecard":
        """Load a scorecard from a DataFrame produced by ``to_frame``."""
        points = {}
        for row in df.collect():
            points.setdefault(row.outcome, {})[row.trait] = row.points
        return cls(points)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row of ``points`` per ``outcome`` and ``trait``, for storage as a table."""
        rows = [
            {"outcome": outcome, "trait": trait, "points": points}
            for outcome, trait_points in self.points.items()
            for trait, points in trait_points.items()
        ]
        return create_small_df(
            spark, rows, "outcome string, trait string, points double"
        ).coalesce(1)

    def probability(self, outcome: str) -> Column:
        """Return the predicted probability of an outcome. Requires the feature columns."""
        points_by_feature = {}
        for trait, points in self.points[outcome].items():
            points_by_feature.setdefault(trait.partition("=")[0], {})[trait] = points
        log_odds = lit(points_by_feature.pop(BASE)[BASE])
        for feature, trait_points in points_by_feature.items():
            points_map = from_json(lit(json.dumps(trait_points)), "map<string, double>")
            log_odds += coalesce(
                try_element_at(points_map, _encode_feature(feature)), lit(0)
            )
        return 1 / (1 + exp(-log_odds))


def _encode_feature(feature: str) -> Column:
    return concat(
        lit(f"{feature}="), fill_null(col(feature).cast("string"), "(missing)")
    )

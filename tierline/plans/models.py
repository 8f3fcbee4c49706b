"""Predictive models trained on the customer history without look-ahead bias.

Each job saves its scorecard as a table in the ``models`` layer, where ``load_model`` reads it.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    struct,
    when,
)

from tierline.functions.values import first_matching_condition
from tierline.functions.versions import VERSION_ORDER_COLUMNS, is_open
from tierline.operators.scorecard import Scorecard
from tierline.plans.book import DEFAULTED, HIGH_RISK, PREMIUM, STANDARD, TIERS, Book
from tierline.sources.warehouse import MODELS, Warehouse

_LOOKBACK_PERIOD = timedelta(days=365)
_MAX_CHANGES = 4
_TIER_FEATURES = ("earlier_tier", "later_tier", "both_tiers", "loan_type", "status")


def default_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    score_from: date = date(2024, 7, 1),
) -> DataFrame:
    """Train a default risk model on loans originated before ``score_from``, and score later loans.

    The features are the loan's type and size and the tier at origination. Using the current tier
    would cause target leakage, since a tier can change because a loan defaulted.
    """
    book = Book(spark, data_dir, warehouse)
    features = {
        "tier": col("version.risk_tier"),
        "type": col("loan_type"),
        "size": _log2_bucket(col("principal_amount")),
    }
    timeline = book.timeline().stored()
    is_training = col("origination_date") < lit(score_from)
    loan_columns = ["customer_id", "origination_date", "loan_type", "principal_amount"]

    def build_features(date_filter: Column, extra_column: str) -> DataFrame:
        loans = book.loans().where(date_filter).select(*loan_columns, extra_column)
        return timeline.lookup(loans, "origination_date").withColumns(features)

    labels = {"default": col("status") == DEFAULTED}
    scorecard = Scorecard.fit(
        build_features(is_training, "status"), list(features), labels
    )
    _save_model(book.warehouse, "default_risk", scorecard)
    return build_features(~is_training, "loan_id").select(
        "loan_id",
        col("tier").alias("risk_tier_at_origination"),
        scorecard.probability("default").alias("default_probability"),
    )


def downgrade_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    score_on: date = date(2024, 6, 30),
    horizon_days: int = 182,
) -> DataFrame:
    """Predict how likely each Standard or Premium customer is to become High-Risk in the horizon.

    The model is trained on customer features as of ``horizon_days`` before ``score_on``, so every
    training label is known by the scoring date.
    """
    book = Book(spark, data_dir, warehouse)
    train_on = score_on - timedelta(days=horizon_days)
    known_versions = book.versions().where(
        col("valid_from").cast("date") <= lit(score_on)
    )
    features = ["tier", "recent_changes", "was_high_risk"]
    training_df = _build_downgrade_candidates(known_versions, train_on)
    scorecard = Scorecard.fit(
        training_df, features, {"downgrade": col("is_downgraded")}
    )
    _save_model(book.warehouse, "downgrade_risk", scorecard)
    return _build_downgrade_candidates(known_versions, score_on).select(
        "customer_id",
        col("tier").alias("risk_tier"),
        scorecard.probability("downgrade").alias("downgrade_probability"),
    )


def unresolved_tier_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Impute the origination tier of each loan that has no matching customer version.

    The model is trained on matched loans, with the matching version excluded from the features.
    It uses the customer's tiers just before and after that version, and the loan's type and
    status. The result contains the most likely tier and its probability.
    """
    book = Book(spark, data_dir, warehouse)
    features_df = build_loan_tier_features(book)
    scorecard = fit_tier_model(features_df)
    _save_model(book.warehouse, "unresolved_tier", scorecard)
    return predict_tier(features_df.where(~col("is_covered")), scorecard).select(
        "loan_id", "customer_id", "principal_amount", "likely_tier", "tier_probability"
    )


def build_loan_tier_features(book: Book) -> DataFrame:
    """Return loans with features for predicting the origination tier, and ``true_tier`` if known."""
    previous_tier = col("earlier.risk_tier")
    next_tier = col("later.risk_tier")
    timeline = book.timeline("valid_from").with_neighbours().stored()
    return timeline.lookup(book.loans().drop("_synced_at"), "origination_date").select(
        "loan_id",
        "customer_id",
        "principal_amount",
        "loan_type",
        "status",
        previous_tier.alias("earlier_tier"),
        next_tier.alias("later_tier"),
        concat(previous_tier, lit(" > "), next_tier).alias("both_tiers"),
        col("version").isNotNull().alias("is_covered"),
        col("version.risk_tier").alias("true_tier"),
    )


def fit_tier_model(features_df: DataFrame) -> Scorecard:
    """Fit a one-vs-rest tier model on the loans whose ``true_tier`` is a valid tier."""
    true_tier = col("true_tier")
    labels = {tier: true_tier == tier for tier in TIERS}
    return Scorecard.fit(
        features_df.where(true_tier.isin(*TIERS)), _TIER_FEATURES, labels
    )


def predict_tier(features_df: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add the predicted ``likely_tier`` and its ``tier_probability``, normalized across tiers."""
    score_columns = {f"_chance_{i}": tier for i, tier in enumerate(TIERS)}
    max_score = greatest(*score_columns)
    prediction = first_matching_condition(
        {tier: col(name) == max_score for name, tier in score_columns.items()}
    )
    return (
        features_df.withColumns(
            {name: scorecard.probability(tier) for name, tier in score_columns.items()}
        )
        .withColumns(
            {
                "likely_tier": prediction,
                "tier_probability": max_score / sum(map(col, score_columns)),
            }
        )
        .drop(*score_columns)
    )


def load_model(warehouse: Warehouse, name: str) -> Scorecard:
    """Load the latest scorecard saved under ``name``."""
    return Scorecard.from_frame(warehouse.table(name, MODELS).read())


def _save_model(warehouse: Warehouse, name: str, scorecard: Scorecard) -> None:
    warehouse.publish(name, scorecard.to_frame(warehouse.spark), MODELS)


def _log2_bucket(amount: Column) -> Column:
    return floor(log2(amount))


def _build_downgrade_candidates(versions: DataFrame, as_of_date: date) -> DataFrame:
    """Return Standard and Premium customers with their features as of the given date.

    ``is_downgraded`` flags customers who have a later High-Risk version.
    """
    start = col("valid_from").cast("date")
    end = col("valid_to").cast("date")
    has_started = start <= lit(as_of_date)
    is_high_risk = col("risk_tier").eqNullSafe(HIGH_RISK)
    is_recent = has_started & (start > lit(as_of_date - _LOOKBACK_PERIOD))

    def is_valid_after(cutoff_date: date) -> Column:
        return has_started & (is_open() | (end > lit(cutoff_date)))

    active_version = F.max(
        when(is_valid_after(as_of_date), struct(*VERSION_ORDER_COLUMNS, "risk_tier"))
    )
    change_count = least(count_if(is_recent), lit(_MAX_CHANGES))
    was_high_risk = bool_or(
        is_high_risk & is_valid_after(as_of_date - _LOOKBACK_PERIOD)
    )
    return (
        versions.select("customer_id", *VERSION_ORDER_COLUMNS, "valid_to", "risk_tier")
        .distinct()
        .groupBy("customer_id")
        .agg(
            active_version["risk_tier"].alias("tier"),
            change_count.alias("recent_changes"),
            was_high_risk.alias("was_high_risk"),
            bool_or(is_high_risk & ~has_started).alias("is_downgraded"),
        )
        .where(col("tier").isin(STANDARD, PREMIUM))
    )

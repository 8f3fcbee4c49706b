"""Serving-layer queries that join loans to the customer history for analysts and dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tierline.operators import intervals
from tierline.operators.matching import match_on_day
from tierline.operators.skew import find_hot_keys, salted_join
from tierline.plans.book import Book
from tierline.plans.marts import build_type2_fact
from tierline.scratch import materialize
from tierline.session import get_shuffle_partitions
from tierline.sources.buckets import BucketSpec
from tierline.sources.schemas import CUSTOMER_ATTRIBUTES
from tierline.sources.warehouse import MARTS, OVERSIZED, SNAPSHOTS, Warehouse

CLUSTERED = "customers_clustered"

_LOAN_COLUMNS = ("loan_id", "customer_id", "principal_amount", "origination_date")
_SURROGATE_KEY = "customer_snapshot_key"


def bi_denormalized_join(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each loan with its origination tier and the customer's current attributes.

    This suits reports in which only the tier must be historical. Loans of deleted customers keep
    their tier and have nulls for the other attributes.
    """
    book = Book(spark, data_dir, warehouse)
    current_attributes = [name for name in CUSTOMER_ATTRIBUTES if name != "risk_tier"]
    return (
        book.timeline(*current_attributes)
        .lookup(book.loans().select(*_LOAN_COLUMNS), "origination_date")
        .select(
            *_LOAN_COLUMNS,
            col("version.risk_tier").alias("risk_tier_at_origination"),
            *(f"current.{name}" for name in current_attributes),
        )
    )


def bi_surrogate_key_join(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each loan with all customer attributes as of origination.

    The point-in-time lookup runs once, into the narrow fact table ``marts.fct_loan_keys``. The
    attributes then need only an equi-join on the surrogate key, which any BI tool can express.
    """
    book = Book(spark, data_dir, warehouse)
    loan_keys = (
        book.timeline("scd_id")
        .lookup(book.loans().select(*_LOAN_COLUMNS), "origination_date")
        .select(*_LOAN_COLUMNS, col("version.scd_id").alias(_SURROGATE_KEY))
    )
    fact = book.warehouse.publish("fct_loan_keys", loan_keys, MARTS)
    history = book.versions().select(
        col("scd_id").alias(_SURROGATE_KEY), *CUSTOMER_ATTRIBUTES
    )
    return salted_join(fact, history.distinct(), [_SURROGATE_KEY], "left")


def fact_preview(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    rows: int = 20,
) -> DataFrame:
    """Return the first Type 2 fact rows by loan and surrogate key, without building the full table.

    Every loan produces at least one fact row, so only the first ``rows`` loans need to be joined.
    """
    book = Book(spark, data_dir, warehouse)
    loans = materialize(book.loans().orderBy("loan_id").limit(rows))
    versions = book.versions().join(
        loans.select("customer_id"), "customer_id", "left_semi"
    )
    cols = (
        "loan_id",
        "customer_id",
        _SURROGATE_KEY,
        "risk_tier_at_origination",
        "principal_amount",
    )
    return (
        build_type2_fact(loans, versions)
        .select(*cols)
        .orderBy("loan_id", _SURROGATE_KEY)
        .limit(rows)
    )


def asof_join_inner(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join loans to the versions valid on their origination date, dropping unmatched loans."""
    book = Book(spark, data_dir, warehouse)
    return join_loans_to_versions(book.loans(), book.versions())


def clustered_asof_join(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Write the history bucketed by customer, and compute ``asof_join_inner`` from that table.

    Joins to ``snapshots.customers_clustered`` do not shuffle it, and a single-customer lookup
    reads one bucket. ``buckets`` defaults to the number of shuffle partitions. The table holds
    every version; a hot key with too many rows for one task spans several files in its bucket.
    """
    book = Book(spark, data_dir, warehouse)
    loans, versions = book.loans(), book.versions()
    bucket_spec = BucketSpec("customer_id", buckets or get_shuffle_partitions(spark))
    hot_keys = find_hot_keys(versions, ["customer_id"])
    table = book.warehouse.publish_clustered(
        CLUSTERED, versions, bucket_spec, hot_keys, SNAPSHOTS
    )
    unskewed_df = table.where(~col(OVERSIZED))
    joined_df = join_loans_to_versions(
        loans.where(~hot_keys.is_hot()), unskewed_df, clustered=True
    )
    if not hot_keys:
        return joined_df
    return joined_df.union(
        join_loans_to_versions(loans.where(hot_keys.is_hot()), table.where(OVERSIZED))
    )


def dimension_as_of(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    moment: datetime = datetime(2024, 6, 30, 12),
) -> DataFrame:
    """Return the customer dimension as of a timestamp, with one row per customer."""
    columns = ("customer_id", "scd_id", *CUSTOMER_ATTRIBUTES, "valid_from", "valid_to")
    versions = Book(spark, data_dir, warehouse).versions().select(*columns)
    effective_versions = intervals.get_versions_as_of(versions, "customer_id", moment)
    return effective_versions.withColumnRenamed("scd_id", _SURROGATE_KEY)


def join_loans_to_versions(
    loans: DataFrame, versions: DataFrame, clustered: bool = False
) -> DataFrame:
    """Inner join each loan to every customer version valid on its origination date."""
    columns = ["risk_tier", "valid_from", "valid_to"]
    loans = loans.select(*_LOAN_COLUMNS)
    return match_on_day(
        loans,
        versions,
        "customer_id",
        "origination_date",
        columns,
        how="inner",
        clustered=clustered,
    ).select("loan_id", "principal_amount", *columns)

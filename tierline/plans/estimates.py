"""Sketch- and sample-based estimates for queries where an exact result needs a costly shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    md5,
    percentile_approx,
    pmod,
    trunc,
    xxhash64,
)

from tierline.functions.values import fill_null, total
from tierline.operators.ranking import top_per_group
from tierline.plans.book import TIERS, UNRESOLVED, Book
from tierline.plans.reports import TIER_COLUMNS, label_missing_tiers, unpivot_tier_basis
from tierline.scratch import materialize
from tierline.sources.warehouse import Warehouse

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_SAMPLING_HASH_RANGE = 2**32


def approx_borrowers_by_tier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the distinct borrowers per origination tier, by month and over all months.

    The overall rows, which have a null month, are unions of the monthly HyperLogLog sketches.
    """
    book = Book(spark, data_dir, warehouse)
    borrower_sketch = hll_sketch_agg("customer_id", _SKETCH_BITS)
    return (
        book.attributed_loans("customer_id", "origination_date")
        .dropna(subset=["customer_id", "origination_date"])
        .groupBy(
            fill_null("origination_tier", UNRESOLVED).alias("risk_tier"),
            trunc("origination_date", "month").alias("month"),
        )
        .agg(count("*").alias("loans"), borrower_sketch.alias("borrowers"))
        .withColumn("origination_month", explode(array("month", lit(None))))
        .groupBy("risk_tier", "origination_month")
        .agg(
            F.sum("loans").alias("loan_count"),
            hll_sketch_estimate(hll_union_agg("borrowers")).alias("borrower_estimate"),
        )
    )


def approx_principal_quantiles(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate the p50, p90 and p99 loan principal by origination tier and by current tier."""
    loans = Book(spark, data_dir, warehouse).attributed_loans("principal_amount")
    probabilities = list(_QUANTILES.values())
    quantiles = percentile_approx("principal_amount", probabilities, _QUANTILE_ACCURACY)
    return (
        unpivot_tier_basis(
            label_missing_tiers(loans.where(col("principal_amount").isNotNull()))
        )
        .groupBy("basis", "risk_tier")
        .agg(
            count("*").alias("loan_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def approx_heavy_borrowers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    share: float = 0.001,
) -> DataFrame:
    """Find customers with more than ``share`` of all loans, whose tier can skew the report.

    A frequent-items sketch returns at most ``2 / share`` candidates with no false negatives. Only
    their loans are then counted, which avoids a shuffle over all customers.
    """
    loans = Book(spark, data_dir, warehouse).loans().select("customer_id").dropna()
    (candidates,) = loans.freqItems(["customer_id"], share / 2).first()
    total_loans = loans.agg(count("*")).scalar()
    return (
        loans.where(col("customer_id").isin(candidates))
        .groupBy("customer_id")
        .agg(count("*").alias("loan_estimate"))
        .withColumn("total_loans", total_loans)
        .where(col("loan_estimate") > share * col("total_loans"))
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    per_stratum: int = 50,
) -> DataFrame:
    """Sample loans for manual audit, stratified by origination tier and current tier.

    Loans are ranked by the MD5 of the loan id, so the sample is reproducible. ``sample_weight`` is
    the number of loans that each sampled loan represents.
    """
    book = Book(spark, data_dir, warehouse)
    loans = materialize(
        label_missing_tiers(book.attributed_loans("loan_id", "principal_amount"))
    )
    order_by = [md5(col("loan_id").cast("string")), col("loan_id")]
    weight = col("count") / least("count", lit(per_stratum))
    return (
        top_per_group(loans, TIER_COLUMNS, order_by, per_stratum, "draw")
        .join(loans.groupBy(*TIER_COLUMNS).count(), TIER_COLUMNS)
        .select(
            "loan_id", *TIER_COLUMNS, "principal_amount", weight.alias("sample_weight")
        )
    )


def sampled_misattribution(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    share: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Estimate each tier's misattribution from a random ``share`` of the loans.

    Loans are sampled by a hash of the seed and the loan id, so the estimate is unbiased and does
    not depend on how the input is partitioned.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    book = Book(spark, data_dir, warehouse)
    hash_bucket = pmod(xxhash64(lit(seed), "loan_id"), lit(_SAMPLING_HASH_RANGE))
    sample = book.loans().where(hash_bucket < share * _SAMPLING_HASH_RANGE)
    sample = sample.select("customer_id", "origination_date", "principal_amount")
    principal_deltas = (
        total("principal_amount", col("version.risk_tier") == tier)
        - total("principal_amount", col("current.risk_tier") == tier)
        for tier in TIERS
    )
    return (
        book.timeline()
        .lookup(sample, "origination_date")
        .agg(*(delta.cast("double") / share for delta in principal_deltas))
        .toDF(*TIERS)
        .unpivot([], None, "risk_tier", "misattribution_estimate")
    )

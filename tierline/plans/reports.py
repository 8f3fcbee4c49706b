"""Misattribution reports. Each loan is counted once, even if the history has quality issues."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    sequence,
    trunc,
    when,
    year,
)

from tierline.functions.time import get_quarter_ends
from tierline.functions.values import (
    differs,
    first_matching_condition,
    fill_null,
    total,
)
from tierline.functions.versions import is_open
from tierline.operators.attribution import UNATTRIBUTED
from tierline.operators.ranking import top_per_group
from tierline.operators.skew import salted_join
from tierline.plans.book import DEFAULTED, Book
from tierline.sources.warehouse import Warehouse

TIER_COLUMNS = ["origination_tier", "current_tier"]


def label_missing_tiers(attributed_df: DataFrame) -> DataFrame:
    """Show a missing origination or current tier as ``Deleted / Unresolved``."""
    return attributed_df.fillna(UNATTRIBUTED, TIER_COLUMNS)


def unpivot_tier_basis(attributed_df: DataFrame) -> DataFrame:
    """Unpivot the origination and current tiers into two rows with ``basis`` and ``risk_tier``."""
    stack_expr = "stack(2, 'origination', origination_tier, 'current', current_tier)"
    return attributed_df.selectExpr("*", f"{stack_expr} AS (basis, risk_tier)")


def unresolved_breakdown(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate all loans by the reason their origination tier did or did not resolve.

    All reasons except ``resolved`` sum to the principal excluded from the report's Type 2 totals.
    """
    book = Book(spark, data_dir, warehouse)
    loans = book.loans().select("customer_id", "origination_date", "principal_amount")
    origination_date = col("origination_date")
    is_unmatched = col("version").isNull()
    history_bounds = (
        book.versions()
        .groupBy("customer_id")
        .agg(
            F.min("valid_from").cast("date").alias("first_day"),
            when(~bool_or(is_open()), F.max("valid_to"))
            .cast("date")
            .alias("closed_on"),
        )
    )
    reasons = {
        "resolved": col("has_tier"),
        "null_tier": col("covered"),
        "no_customer_id": col("customer_id").isNull(),
        "no_date": origination_date.isNull(),
        "no_history": col("first_day").isNull(),
        "before_first_version": origination_date < col("first_day"),
        "after_close": origination_date >= col("closed_on"),
        "in_gap": lit(True),
    }
    # Matched loans aggregate into two rows, so only unmatched loans join to the history bounds.
    return (
        book.timeline()
        .lookup(loans, "origination_date")
        .groupBy(
            col("version.risk_tier").isNotNull().alias("has_tier"),
            (~is_unmatched).alias("covered"),
            when(is_unmatched, col("customer_id")).alias("customer_id"),
            when(is_unmatched, origination_date).alias("origination_date"),
        )
        .agg(count("*").alias("loans"), F.sum("principal_amount").alias("amount"))
        .join(history_bounds, "customer_id", "left")
        .groupBy(first_matching_condition(reasons).alias("reason"))
        .agg(F.sum("loans").alias("loan_count"), total("amount").alias("principal"))
    )


def tier_migration_matrix(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate loan count and principal by origination tier and current tier.

    ``loan_share`` is each row's fraction of the loans with the same origination tier.
    """
    attributed_df = Book(spark, data_dir, warehouse).attributed_loans(
        "principal_amount"
    )
    tier_loan_count = F.sum("loan_count").over(Window.partitionBy("origination_tier"))
    return (
        label_missing_tiers(attributed_df)
        .groupBy(*TIER_COLUMNS)
        .agg(
            count("*").alias("loan_count"), total("principal_amount").alias("principal")
        )
        .withColumn("loan_share", col("loan_count") / tier_loan_count)
    )


def reconciliation_bridge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Reconcile each tier's Type 1 principal to its Type 2 principal.

    Subtract principal that moved in from other tiers or had no origination tier; add principal
    that moved out or has no current tier.
    """
    attributed_df = Book(spark, data_dir, warehouse).attributed_loans(
        "principal_amount"
    )
    totals_df = attributed_df.groupBy(*TIER_COLUMNS).agg(
        F.sum("principal_amount").alias("amount")
    )
    origination, current = map(col, TIER_COLUMNS)
    is_type1 = col("basis") == "current"
    tier_changed = origination != current
    return (
        unpivot_tier_basis(totals_df)
        .where(col("risk_tier").isNotNull())
        .groupBy("risk_tier")
        .agg(
            total("amount", is_type1).alias("type1_principal"),
            total("amount", is_type1 & tier_changed).alias("moved_in"),
            total("amount", is_type1 & origination.isNull()).alias(
                "no_origination_tier"
            ),
            total("amount", ~is_type1 & tier_changed).alias("moved_out"),
            total("amount", ~is_type1 & current.isNull()).alias("no_current_tier"),
            total("amount", ~is_type1).alias("type2_principal"),
        )
    )


def misattribution_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Roll up misattributed principal by tier, origination quarter and loan type.

    ``detail_level`` is the number of columns a row is grouped by. It distinguishes a subtotal from
    a group of loans with a null date or type.
    """
    book = Book(spark, data_dir, warehouse)
    attributed_df = book.attributed_loans(
        "origination_date", "loan_type", "principal_amount"
    )
    quarter = trunc("origination_date", "quarter").alias("origination_quarter")
    totals_df = attributed_df.groupBy(*TIER_COLUMNS, quarter, "loan_type").agg(
        F.sum("principal_amount").alias("amount")
    )
    rollup_columns = ["risk_tier", "origination_quarter", "loan_type"]
    is_current = col("basis") == "current"
    type1_total = total("amount", is_current)
    type2_total = total("amount", ~is_current)
    metrics = {
        "total_principal_type1": type1_total,
        "total_principal_type2": type2_total,
        "misattribution_amount": type2_total - type1_total,
    }
    return (
        unpivot_tier_basis(label_missing_tiers(totals_df))
        .rollup(*rollup_columns)
        .agg(
            (len(rollup_columns) - bit_count(grouping_id())).alias("detail_level"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .where(col("detail_level") > 0)
        .select("detail_level", *rollup_columns, *metrics)
    )


def top_misattributed_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    per_tier: int = 100,
) -> DataFrame:
    """Return the top customers per origination tier, ranked by principal that moved out of it."""
    book = Book(spark, data_dir, warehouse)
    origination, current = map(col, TIER_COLUMNS)
    migrated_df = (
        book.attributed_loans("customer_id", "principal_amount")
        .where(origination.isNotNull() & differs(origination, current))
        .groupBy("origination_tier", "customer_id", "current_tier")
        .agg(
            count("*").alias("loan_count"), total("principal_amount").alias("principal")
        )
    )
    order_by = [desc("principal"), asc("customer_id")]
    return top_per_group(
        migrated_df, ["origination_tier"], order_by, per_tier, "tier_rank"
    ).select(
        "origination_tier",
        "tier_rank",
        "customer_id",
        "current_tier",
        "loan_count",
        "principal",
    )


def period_restatement(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    start: date = date(2023, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Compute how past quarters are restated when each quarterly report uses tiers as of its date.

    ``restated_by`` is the change in principal since the previous report. It is null if that
    report could not have included the quarter.
    """
    book = Book(spark, data_dir, warehouse)
    dates = get_quarter_ends(start, end)
    quarter = col("origination_quarter")
    report_index = col("report")
    loans = book.loans().select(
        "customer_id",
        trunc("origination_date", "quarter").alias("origination_quarter"),
        "principal_amount",
    )
    tiers = book.timeline().on_days(dates)
    totals_df = (
        salted_join(loans.where(quarter <= lit(end)), tiers, ["customer_id"], "left")
        .fillna({"start": 0, "stop": len(dates)})
        .withColumn("risk_tier", fill_null("version.risk_tier", UNATTRIBUTED))
        .groupBy("start", "stop", quarter, "risk_tier")
        .agg(F.sum("principal_amount").alias("amount"))
        .withColumn("report", explode(sequence("start", col("stop") - 1)))
        .where(quarter <= lit(dates)[report_index])
    )
    # Emit each total twice: for its own report, and as the previous value for the next report.
    is_previous = col("offset") == 1
    report_date = col("report_date")
    principal = total("amount", ~is_previous)
    is_comparable = (report_date > lit(dates[0])) & (
        quarter < trunc(report_date, "quarter")
    )
    return (
        totals_df.withColumn("offset", explode(lit([0, 1])))
        .withColumn("report_date", get(lit(dates), report_index + col("offset")))
        .where(report_date.isNotNull())
        .groupBy(report_date, quarter, "risk_tier")
        .agg(
            principal.alias("principal"),
            when(is_comparable, principal - total("amount", is_previous)).alias(
                "restated_by"
            ),
        )
    )


def default_rate_by_tier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare default rates per tier and origination year under Type 1 and Type 2 attribution."""
    book = Book(spark, data_dir, warehouse)
    is_defaulted = col("status") == DEFAULTED
    totals_df = (
        book.attributed_loans("origination_date", "status", "principal_amount")
        .groupBy(*TIER_COLUMNS, year("origination_date").alias("origination_year"))
        .agg(
            count("*").alias("loans"),
            count_if(is_defaulted).alias("defaults"),
            total("principal_amount", is_defaulted).alias("lost"),
        )
    )
    return (
        unpivot_tier_basis(label_missing_tiers(totals_df))
        .groupBy("basis", "origination_year", "risk_tier")
        .agg(
            F.sum("loans").alias("loan_count"),
            F.sum("defaults").alias("default_count"),
            (F.sum("defaults") / F.sum("loans")).alias("default_rate"),
            total("lost").alias("defaulted_principal"),
        )
    )

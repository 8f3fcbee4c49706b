"""Data quality checks on the marts, the customer history and the source.

Each check persists and returns its results. A failed check also issues a ``CheckFailedWarning``,
or raises ``CheckFailed`` if called with ``strict``.
"""

import warnings
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, isnull, lit

from tierline.errors import CheckWarning, report_check_failure
from tierline.functions.time import hours_between
from tierline.functions.values import first_matching_condition, total
from tierline.functions.versions import is_open
from tierline.operators import intervals
from tierline.operators.attribution import UNATTRIBUTED
from tierline.operators.quality import (
    MATCHED,
    ORPHANED,
    accepted_values,
    freshness_status,
    not_null,
    reconcile,
    run_tests,
    unique,
)
from tierline.operators.skew import salted_join
from tierline.plans.book import ACTIVE, TIERS, Book
from tierline.plans.marts import REPORT, build_tables
from tierline.sources.warehouse import AUDIT, MARTS, Warehouse

# Freshness thresholds, in hours, above which the customer source triggers a warning or an error.
WARN_HOURS, ERROR_HOURS = 24.0, 48.0

# Column-level data quality tests for each mart.
MART_TESTS = {
    "dim_customers": (
        unique("customer_id"),
        not_null("customer_id"),
        not_null("risk_tier"),
        accepted_values("risk_tier", TIERS),
    ),
    "dim_customers_history": (
        unique("customer_snapshot_key"),
        not_null("customer_snapshot_key"),
        not_null("customer_id"),
        not_null("risk_tier"),
        accepted_values("risk_tier", TIERS),
    ),
    "fct_loans_type1": (
        unique("loan_id"),
        not_null("loan_id"),
        not_null("customer_id"),
        accepted_values("risk_tier_current", TIERS),
    ),
    "fct_loans_type2": (
        unique("loan_id"),
        not_null("loan_id"),
        not_null("customer_id"),
        accepted_values("risk_tier_at_origination", TIERS),
    ),
    REPORT: (
        unique("risk_tier"),
        accepted_values("risk_tier", (*TIERS, UNATTRIBUTED)),
    ),
}


def check_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Run all declared tests on the marts, building the marts first if any are missing."""
    book = Book(spark, data_dir, warehouse)
    return record_tests(book.warehouse, _get_or_build_marts(book), strict)


def record_tests(
    warehouse: Warehouse, marts: Mapping[str, DataFrame], strict: bool
) -> DataFrame:
    """Test the given marts and write the results to ``audit.mart_tests``."""
    results, counts = _publish_findings(
        warehouse,
        "mart_tests",
        run_tests(marts, MART_TESTS),
        failed=col("status") == "fail",
    )
    if counts["failed"]:
        report_check_failure(f"{counts['failed']} mart tests failed", strict)
    return results


def fact_reconciliation(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Reconcile both loan fact tables against the source, and report the unreconciled principal.

    Each loan is ``matched``, ``repeated``, ``missing`` from the fact, ``unknown`` to the source,
    ``altered`` in amount, or ``orphaned`` because its surrogate key is no longer in the history.
    Column tests detect only the duplicates, and do not measure the principal affected.
    """
    book = Book(spark, data_dir, warehouse)
    marts = _get_or_build_marts(book)
    join_key = "customer_snapshot_key"
    known_keys = book.versions().select(
        col("scd_id").alias(join_key), lit(True).alias("known")
    )
    type2_df = marts["fct_loans_type2"].select("loan_id", "principal_amount", join_key)
    type2_df = salted_join(
        type2_df, known_keys.distinct(), [join_key], "left", unique=True
    )
    facts = {
        "fct_loans_type1": marts["fct_loans_type1"].withColumn(ORPHANED, lit(False)),
        "fct_loans_type2": type2_df.withColumn(
            ORPHANED, isnotnull(join_key) & isnull("known")
        ),
    }
    results = reconcile(
        book.loans(), facts, "loan_id", "principal_amount"
    ).withColumnsRenamed(
        {
            "keys": "loan_count",
            "source_total": "source_principal",
            "model_total": "fact_principal",
        }
    )
    results, counts = _publish_findings(
        book.warehouse, "fact_reconciliation", results, untied=col("outcome") != MATCHED
    )
    if counts["untied"]:
        report_check_failure("the loan facts do not tie to the loan source", strict)
    return results


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    loaded_at: str = "_synced_at",
    warn_hours: float = WARN_HOURS,
    error_hours: float = ERROR_HOURS,
    strict: bool = False,
) -> DataFrame:
    """Measure the time since the customer source was last synced, as of each run.

    A stale source makes a snapshot miss changes. Only the status ``error`` fails the check.
    """
    book = Book(spark, data_dir, warehouse)
    freshness_df = (
        book.extracts.groupBy("extracted_at")
        .agg(F.max(loaded_at).alias("last_synced_at"))
        .withColumn(
            "age_hours", hours_between(col("last_synced_at"), col("extracted_at"))
        )
        .withColumn(
            "status", freshness_status(col("age_hours"), warn_hours, error_hours)
        )
    )
    status = col("status")
    freshness_df, counts = _publish_findings(
        book.warehouse,
        "source_freshness",
        freshness_df,
        warn=status == "warn",
        error=status == "error",
    )
    message = "the source was stale: {warn} runs with a warning, {error} with an error"
    if counts["error"]:
        report_check_failure(message.format(**counts), strict)
    elif counts["warn"]:
        warnings.warn(message.format(**counts), CheckWarning, stacklevel=2)
    return freshness_df


def history_integrity(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """List integrity violations in stored versions that would duplicate or misattribute loans."""
    book = Book(spark, data_dir, warehouse)
    violations = intervals.faults(book.versions(), "customer_id")
    violations, counts = _publish_findings(
        book.warehouse, "history_faults", violations, faults=lit(True)
    )
    if counts["faults"]:
        report_check_failure(
            f"the customer history has {counts['faults']} faults", strict
        )
    return violations


def ghost_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find customers who are deleted in the source but still have an open version in the history.

    The result includes each customer's active loan count and principal.
    """
    book = Book(spark, data_dir, warehouse)
    open_customers = book.versions().where(is_open()).select("customer_id").distinct()
    source_customers = (
        book.customers()
        .groupBy("customer_id")
        .agg(bool_or(col("_is_deleted").eqNullSafe(True)).alias("flagged"))
    )
    active_loans = book.loans().where(col("status") == ACTIVE)
    exposure = active_loans.groupBy("customer_id").agg(
        count("*").alias("active_loans"),
        total("principal_amount").alias("active_principal"),
    )
    deletion_conditions = {
        "hard_deleted": col("flagged").isNull(),
        "soft_deleted": col("flagged"),
    }
    return (
        open_customers.join(source_customers, "customer_id", "left")
        .select(
            "customer_id",
            first_matching_condition(deletion_conditions).alias("ghost_kind"),
        )
        .where(col("ghost_kind").isNotNull())
        .join(exposure, "customer_id", "left")
        .fillna(0, ["active_loans", "active_principal"])
    )


def _get_or_build_marts(book: Book) -> dict[str, DataFrame]:
    if all(book.holds(model, MARTS) for model in MART_TESTS):
        return {
            model: book.warehouse.table(model, MARTS).read() for model in MART_TESTS
        }
    return build_tables(book)


def _publish_findings(
    warehouse: Warehouse, name: str, findings: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Write findings to the audit layer, counting rows matching each condition in the same pass."""
    observation = Observation()
    count_exprs = (
        count_if(condition).alias(label) for label, condition in conditions.items()
    )
    return (
        warehouse.publish(name, findings.observe(observation, *count_exprs), AUDIT),
        observation.get,
    )

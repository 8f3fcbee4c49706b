"""The marts: two customer dimensions, two loan facts, and the report that compares the facts.

The marts show the history as it is stored. Its repeats and overlaps are not hidden here, so
that the mart tests find them.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tierline.functions.values import TOTAL_TYPE, total
from tierline.functions.versions import is_open
from tierline.operators.attribution import (
    AttributionSpec,
    compare_attributions,
    pivot_by_scd_type,
)
from tierline.operators.matching import match_current, match_on_day
from tierline.plans.book import Book
from tierline.plans.staging import stg_customers, stg_loans
from tierline.session import run_concurrently
from tierline.sources.schemas import CUSTOMER_ATTRIBUTES, LOAN_ATTRIBUTES
from tierline.sources.warehouse import MARTS, STAGING, Warehouse

PRINCIPAL_BY_TIER = AttributionSpec(
    key="customer_id",
    attribute="risk_tier",
    fact_date="origination_date",
    measure="principal_amount",
)
REPORT = "report_misattribution"
REPORT_COLUMNS = {
    "total_type1": "total_principal_type1",
    "total_type2": "total_principal_type2",
    "count_type1": "loan_count_type1",
    "count_type2": "loan_count_type2",
}

_DIMENSION_COLUMNS = ("customer_id", *CUSTOMER_ATTRIBUTES, "updated_at", "valid_from")


def dim_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace ``marts.dim_customers``: the open versions, for reports on the present."""
    book = Book(spark, data_dir, warehouse)
    return book.warehouse.publish(
        "dim_customers", build_current_dimension(book.versions()), MARTS
    )


def dim_customers_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace ``marts.dim_customers_history``: every version, under its surrogate key."""
    book = Book(spark, data_dir, warehouse)
    history = build_history_dimension(book.versions())
    return book.warehouse.publish("dim_customers_history", history, MARTS)


def fct_loans_type1(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace ``marts.fct_loans_type1``: loans under their customer's tier of today.

    This is the naive attribution. It relabels old loans whenever a tier changes and loses the
    tier of a deleted customer's loans; it is kept to measure that error.
    """
    book = Book(spark, data_dir, warehouse)
    fact = build_type1_fact(book.loans(), build_current_dimension(book.versions()))
    return book.warehouse.publish("fct_loans_type1", fact, MARTS)


def fct_loans_type2(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace ``marts.fct_loans_type2``: loans with the version valid on their origination day."""
    book = Book(spark, data_dir, warehouse)
    fact = build_type2_fact(book.loans(), book.versions())
    return book.warehouse.publish("fct_loans_type2", fact, MARTS)


def report_misattribution(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace the headline report: principal and loans per tier under both attributions.

    ``misattribution_amount`` is what a tier gains when loans are counted under the tier at
    origination rather than today's. The report is computed straight from loans and history, so
    neither fact has to be built for it.
    """
    book = Book(spark, data_dir, warehouse)
    compared = compare_attributions(book.loans(), book.versions(), PRINCIPAL_BY_TIER)
    return _publish_report(book.warehouse, compared).orderBy("risk_tier")


def attribute_misattribution(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    attribute: str = "city",
) -> DataFrame:
    """The headline report for another customer attribute, such as the city of a regional report."""
    book = Book(spark, data_dir, warehouse)
    spec = replace(PRINCIPAL_BY_TIER, attribute=attribute)
    compared = compare_attributions(book.loans(), book.versions(), spec)
    return compared.withColumnsRenamed(REPORT_COLUMNS)


def build_marts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build both staging views and all five marts, and list their rows and principal."""
    book = Book(spark, data_dir, warehouse)
    views = {
        view.__name__: view(spark, data_dir, book.warehouse)
        for view in (stg_customers, stg_loans)
    }
    built = {STAGING: views, MARTS: build_tables(book, views["stg_loans"])}

    def summary(layer: str, model: str, rows: DataFrame) -> DataFrame:
        has_principal = "principal_amount" in rows.columns
        principal = (
            total("principal_amount") if has_principal else lit(None).cast(TOTAL_TYPE)
        )
        return rows.agg(
            lit(model).alias("model"),
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            principal.alias("total_principal"),
        )

    summaries = (
        summary(layer, *model) for layer in built for model in built[layer].items()
    )
    return reduce(DataFrame.unionByName, summaries)


def build_tables(
    book: Book, staged_loans: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Replace the marts, each from the stored models before it: dimensions, facts, the report.

    The snapshot is opened once, so all of them show the same commit even if a run goes on.
    """
    if staged_loans is None:
        staged_loans = stg_loans(book.spark, book.data_dir, book.warehouse)
    versions, marts = book.versions(), {}

    def publish(name: str, rows: DataFrame) -> DataFrame:
        marts[name] = book.warehouse.publish(name, rows, MARTS)
        return marts[name]

    def type1_side() -> None:
        current = publish("dim_customers", build_current_dimension(versions))
        publish("fct_loans_type1", build_type1_fact(staged_loans, current))

    def type2_side() -> None:
        history = publish("dim_customers_history", build_history_dimension(versions))
        history = history.withColumnRenamed("customer_snapshot_key", "scd_id")
        publish("fct_loans_type2", build_type2_fact(staged_loans, history))

    run_concurrently(book.spark, type1_side, type2_side)
    return marts | {REPORT: _publish_report(book.warehouse, compare_facts(marts))}


def compare_facts(marts: dict[str, DataFrame]) -> DataFrame:
    """The totals per tier of both loan facts, side by side."""

    def totals(scd_type: int, tier: str) -> DataFrame:
        return (
            marts[f"fct_loans_type{scd_type}"]
            .groupBy(col(tier).alias("risk_tier"))
            .agg(F.sum("principal_amount").alias("amount"), count("*").alias("facts"))
            .withColumn("scd_type", lit(scd_type))
        )

    both = totals(1, "risk_tier_current").unionByName(
        totals(2, "risk_tier_at_origination")
    )
    return pivot_by_scd_type(both, "risk_tier")


def build_current_dimension(versions: DataFrame) -> DataFrame:
    """The open versions, without the columns that only the snapshot needs."""
    return versions.where(is_open()).select(*_DIMENSION_COLUMNS)


def build_history_dimension(versions: DataFrame) -> DataFrame:
    """Every version under its surrogate key, without the columns that only the snapshot needs."""
    return versions.select(
        col("scd_id").alias("customer_snapshot_key"), *_DIMENSION_COLUMNS, "valid_to"
    )


def build_type1_fact(loans: DataFrame, current: DataFrame) -> DataFrame:
    """Loans with the tier and name of each row that the current dimension has for the customer."""
    values = [col("risk_tier").alias("risk_tier_current"), "full_name"]
    loans = loans.select("loan_id", *LOAN_ATTRIBUTES)
    return match_current(
        loans, current.withColumn("valid_to", lit(None)), "customer_id", values
    )


def build_type2_fact(loans: DataFrame, versions: DataFrame) -> DataFrame:
    """Loans with the key, tier, name and validity of each version that covers their origination."""
    values = [
        col("scd_id").alias("customer_snapshot_key"),
        col("risk_tier").alias("risk_tier_at_origination"),
        "full_name",
        "valid_from",
        "valid_to",
    ]
    loans = loans.select("loan_id", *LOAN_ATTRIBUTES)
    return match_on_day(loans, versions, "customer_id", "origination_date", values)


def _publish_report(warehouse: Warehouse, compared: DataFrame) -> DataFrame:
    return warehouse.publish(REPORT, compared.withColumnsRenamed(REPORT_COLUMNS), MARTS)

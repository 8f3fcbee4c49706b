"""Loading source files into the raw layer, and keeping invalid records out of the marts."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, size, when

from tierline.functions.values import all_matching_conditions
from tierline.operators.skew import salted_join
from tierline.plans.book import LOAN_STATUSES, LOAN_TYPES, Book
from tierline.scratch import materialize, scratch_scope
from tierline.session import run_concurrently
from tierline.sources import lines
from tierline.sources.schemas import CUSTOMERS_SCHEMA, LOAN_ATTRIBUTES, LOANS_SCHEMA
from tierline.sources.table import PART_COLUMN
from tierline.sources.warehouse import AUDIT, RAW, STAGING, Warehouse

SOUND, QUARANTINED = "sound", "quarantined"


def load_raw_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``raw.customers`` with the customers parsed from the source JSON lines.

    Customers are deduplicated by keeping the last line. Malformed lines are written to
    ``audit.rejected_customers`` with their file name and a rejection reason.
    """
    book = Book(spark, data_dir, warehouse)
    parsed_df = lines.read_json(book.delivered("customer_lines"), CUSTOMERS_SCHEMA)
    return _load(
        book.warehouse, "customers", parsed_df, CUSTOMERS_SCHEMA, book.store_customers
    )


def load_raw_loans(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``raw.loans`` with the loans parsed from the source CSV lines.

    Loans are deduplicated by keeping the last line. Malformed lines, including headers, are
    written to ``audit.rejected_loans`` with their file name and a rejection reason.
    """
    book = Book(spark, data_dir, warehouse)
    parsed_df = lines.read_delimited(book.delivered("loan_lines"), LOANS_SCHEMA)
    write_records = partial(book.warehouse.publish, "loans", layer=RAW)
    return _load(book.warehouse, "loans", parsed_df, LOANS_SCHEMA, write_records)


def loan_load_rejects(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report which loan lines a load would reject and why, without loading any loans.

    The reason is ``field_count`` or the name of the first invalid field. The rows are written to
    ``audit.rejected_loans``.
    """
    book = Book(spark, data_dir, warehouse)
    parsed_df = lines.read_delimited(book.delivered("loan_lines"), LOANS_SCHEMA)
    return book.warehouse.publish(
        "rejected_loans", lines.get_rejected_lines(parsed_df), AUDIT
    )


def loan_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine loans that violate a business rule, and return one row per violation.

    Every loan is written to either the ``sound`` or the ``quarantined`` partition of
    ``staging.validated_loans``, in a single pass and a single commit.
    """
    book = Book(spark, data_dir, warehouse)
    known_customers = (
        book.versions().select("customer_id").distinct().withColumn("known", lit(True))
    )
    customer_id = col("customer_id")
    principal = col("principal_amount")
    rules = {
        "missing_customer": customer_id.isNull(),
        "unknown_customer": customer_id.isNotNull() & col("known").isNull(),
        "missing_date": col("origination_date").isNull(),
        "bad_principal": principal.isNull() | (principal <= 0),
        "bad_loan_type": ~col("loan_type").isin(*LOAN_TYPES),
        "bad_status": ~col("status").isin(*LOAN_STATUSES),
    }
    table = book.warehouse.table("validated_loans", STAGING)
    table.replace(
        salted_join(book.loans(), known_customers, ["customer_id"], "left", unique=True)
        .select(*LOANS_SCHEMA, all_matching_conditions(rules).alias("broken_rules"))
        .withColumn(
            PART_COLUMN, when(size("broken_rules") == 0, SOUND).otherwise(QUARANTINED)
        )
    )
    return table.read(QUARANTINED).select(
        "loan_id", *LOAN_ATTRIBUTES, explode("broken_rules").alias("rule_name")
    )


def _load(
    warehouse: Warehouse,
    name: str,
    parsed_df: DataFrame,
    schema: Mapping[str, str],
    write_records: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Materialize the parsed lines once, then write valid and rejected records concurrently."""
    with scratch_scope(warehouse.spark):
        rejected_line = when(col("reason").isNotNull(), col("raw_line"))
        parsed_df = materialize(parsed_df.withColumn("raw_line", rejected_line))
        valid_df, _ = run_concurrently(
            warehouse.spark,
            lambda: write_records(lines.loaded(parsed_df, schema)),
            lambda: warehouse.publish(
                f"rejected_{name}", lines.get_rejected_lines(parsed_df), AUDIT
            ),
        )
    return valid_df

"""Staging layer: non-materialized views that select the declared columns of the raw sources."""

from pyspark.sql import DataFrame, SparkSession

from tierline.plans.book import Book
from tierline.sources.delivered import table_path
from tierline.sources.schemas import CUSTOMERS_SCHEMA, LOANS_SCHEMA
from tierline.sources.warehouse import RAW, STAGING, Warehouse

# Also excludes customers with a null flag, since they are not known to be active.
NOT_SOFT_DELETED = "NOT _is_deleted"


def stg_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the view ``staging.stg_customers``: the current source without soft-deleted rows."""
    book = Book(spark, data_dir, warehouse)
    if book.stores_customers():
        source = _register_stored(book, "customers")
    else:
        extracts_table = _register_delivered(book, "customer_extracts")
        last_run_sql = f"(SELECT max(extracted_at) FROM {extracts_table})"
        source = f"(SELECT * FROM {extracts_table} WHERE extracted_at = {last_run_sql})"
    query = (
        f"SELECT {', '.join(CUSTOMERS_SCHEMA)} FROM {source} WHERE {NOT_SOFT_DELETED}"
    )
    return book.warehouse.publish_view("stg_customers", query, STAGING)


def stg_loans(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the view ``staging.stg_loans``: every loan, with the declared columns."""
    book = Book(spark, data_dir, warehouse)
    source = _register_stored(book, "loans") or _register_delivered(book, "raw_loans")
    query = f"SELECT {', '.join(LOANS_SCHEMA)} FROM {source}"
    return book.warehouse.publish_view("stg_loans", query, STAGING)


def _register_stored(book: Book, name: str) -> str | None:
    table = book.warehouse.table(name, RAW)
    return book.warehouse.register_table(name, table, RAW) if table.exists else None


def _register_delivered(book: Book, name: str) -> str:
    path = table_path(book.data_dir, name)
    return book.warehouse.register_files(name, path, book.delivered(name).schema, RAW)

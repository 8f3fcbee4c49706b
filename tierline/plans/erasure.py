"""Right-to-erasure jobs: remove customer data and assess the downstream impact."""

import logging
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tierline.errors import report_check_failure
from tierline.functions.values import normalize_text, fill_null, total
from tierline.operators.components import group_by_shared_values
from tierline.operators.skew import find_hot_join_keys, salted_join
from tierline.plans.book import TIMESTAMP_SNAPSHOT_SPEC, SNAPSHOT, UNRESOLVED, Book
from tierline.plans.marts import build_tables, compare_facts
from tierline.scratch import materialize
from tierline.session import run_concurrently
from tierline.sources.snapshot import Snapshot
from tierline.sources.table import Table
from tierline.sources.warehouse import AUDIT, MARTS, RAW, SNAPSHOTS, Warehouse

log = logging.getLogger(__name__)

PII_COLUMNS = ("full_name", "email", "city")

_RAW_TABLES = ("customer_extracts", "customer_changes")
_MARTS = (
    "dim_customers",
    "dim_customers_history",
    "fct_loans_type1",
    "fct_loans_type2",
)
# Warehouse (name, layer) of each table affected by an erasure.
_TABLE_LOCATIONS = {
    **{name: (name, RAW) for name in _RAW_TABLES},
    "customer_versions": (SNAPSHOT, SNAPSHOTS),
    **{name: (name, MARTS) for name in _MARTS},
}
_ERASURE_AUDIT_SCHEMA = (
    "customer_id bigint, table_name string, rows_before bigint, rows_after bigint, "
    "values_removed bigint"
)


def history_purge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Hard-delete all versions of customers who requested erasure; return the remaining history.

    Closing a version retains its PII, so this job rewrites the snapshot without those rows. Stale
    files written by this run are deleted. Files from earlier runs are never deleted here: the job
    lists them and reports a check failure until they are removed. Delete the customers from the
    source first, or the next snapshot run will reinsert them.
    """
    book = Book(spark, data_dir, warehouse)
    snapshot = book.inherited_snapshot()
    customer_count, row_count = purge(snapshot, _get_customers_to_erase(book))
    log.info("purged %d rows of %d customers", row_count, customer_count)
    if stale_folders := snapshot.table.stale_folders():
        report_check_failure(
            f"erased rows may remain until these are deleted: {stale_folders}", strict
        )
    return book.versions()


def purge(snapshot: Snapshot, erased: DataFrame) -> tuple[int, int]:
    """Delete the ``erased`` keys from the snapshot and return the deleted key and row counts.

    The rewrite is skipped if no keys match, so repeating a purge creates no new stale files.
    """
    versions = snapshot.table.read()
    key = snapshot.spec.key
    hot_keys = find_hot_join_keys(versions, erased, [key])
    matched = salted_join(
        versions.select(key), erased, [key], "left_semi", hot=hot_keys
    )
    key_count, row_count = matched.agg(count_distinct(key), count("*")).first()
    if row_count:
        snapshot.replace(
            salted_join(versions, erased, [key], "left_anti", hot=hot_keys)
        )
    snapshot.table.remove_own_stale_folders()
    return key_count, row_count


def warehouse_erasure(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Remove erased customers' PII from every layer while preserving their tier attribution.

    Their rows are deleted from the warehouse copies of the extracts and the change log. In the
    snapshot and the marts, their name, email and city are set to null. The job verifies that none
    of their PII remains and that the report is unchanged. It deletes the stale files it wrote
    itself, and reports a check failure while files from earlier runs remain.

    Returns ``audit.erasures``: row counts before and after, and the number of values removed, per
    customer and table. It is committed before any erasure, so the audit trail survives a failure.
    """
    book = Book(spark, data_dir, warehouse)
    erased = materialize(_get_customers_to_erase(book))
    tables = _ensure_erasure_tables(book)

    def compute_impact() -> DataFrame:
        return reduce(
            DataFrame.union,
            (_compute_erasure_impact(n, t.read(), erased) for n, t in tables.items()),
        )

    def build_report() -> DataFrame:
        return materialize(
            compare_facts({name: tables[name].read() for name in _MARTS})
        )

    impact = materialize(compute_impact())
    report_before = build_report()
    audit_table = book.warehouse.kept_table("erasures", AUDIT, _ERASURE_AUDIT_SCHEMA)
    new_audit_rows = impact.join(
        audit_table.read(), ["customer_id", "table_name"], "left_anti"
    )
    if not new_audit_rows.isEmpty():
        audit_table.append(new_audit_rows)

    needs_erasure = (col("rows_after") < col("rows_before")) | (
        col("values_removed") > 0
    )
    if pending_tables := [
        name
        for (name,) in impact.where(needs_erasure)
        .select("table_name")
        .distinct()
        .collect()
    ]:
        run_concurrently(
            spark,
            *(
                partial(_erase, book, name, tables[name], erased)
                for name in pending_tables
            ),
        )

    if not compute_impact().where(needs_erasure).isEmpty():
        report_check_failure(
            "personal values of erased customers are still stored", strict
        )
    both_reports = report_before.union(build_report())
    if (
        not both_reports.groupBy(*both_reports.columns)
        .count()
        .where("count = 1")
        .isEmpty()
    ):
        report_check_failure(
            "the erasure has changed the misattribution report", strict
        )
    for table in tables.values():
        table.remove_own_stale_folders()
    if stale_folders := [
        folder for table in tables.values() for folder in table.stale_folders()
    ]:
        report_check_failure(
            f"erased values may remain until these are deleted: {stale_folders}", strict
        )
    return audit_table.read()


def _ensure_erasure_tables(book: Book) -> dict[str, Table]:
    """Return the tables affected by an erasure, building any that do not exist yet."""
    snapshot_table = book.inherited_snapshot().table
    for name in _RAW_TABLES:
        if not book.holds(name, RAW):
            book.warehouse.publish(name, book.delivered(name), RAW)
    if not all(book.holds(name, MARTS) for name in _MARTS):
        build_tables(book)
    tables = {
        name: book.warehouse.table(*location)
        for name, location in _TABLE_LOCATIONS.items()
    }
    return tables | {"customer_versions": snapshot_table}


def _compute_erasure_impact(name: str, df: DataFrame, erased: DataFrame) -> DataFrame:
    """Count each erased customer's rows before and after erasure, and PII values, in one table."""
    pii_counts = df.select("customer_id", _count_pii_values(df).alias("held"))
    return (
        salted_join(pii_counts, erased, ["customer_id"], "left_semi")
        .groupBy("customer_id", lit(name).alias("table_name"))
        .agg(
            count("*").alias("rows_before"),
            count_if(lit(name not in _RAW_TABLES)).alias("rows_after"),
            F.sum("held").alias("values_removed"),
        )
    )


def _count_pii_values(df: DataFrame) -> Column:
    return sum(
        col(name).isNotNull().cast("int") for name in PII_COLUMNS if name in df.columns
    )


def _erase(book: Book, name: str, table: Table, erased: DataFrame) -> None:
    df = table.read()
    is_retained = col("_erased").isNull()
    flagged = salted_join(
        df, erased.withColumn("_erased", lit(True)), ["customer_id"], "left"
    )
    masked_columns = {
        column: when(is_retained, col(column))
        for column in PII_COLUMNS
        if column in df.columns
    }
    redacted = (
        flagged.where(is_retained)
        if name in _RAW_TABLES
        else flagged.withColumns(masked_columns)
    )
    if name == "customer_versions":
        Snapshot(table, TIMESTAMP_SNAPSHOT_SPEC).replace(redacted.drop("_erased"))
    else:
        table.replace(redacted.drop("_erased"))
        book.warehouse.register_table(name, table, _TABLE_LOCATIONS[name][1])


def purge_fact_impact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count, per tier, the loans that a purge would leave with a dangling surrogate key."""
    book = Book(spark, data_dir, warehouse)
    loans = book.loans().select("customer_id", "origination_date", "principal_amount")
    erased = _get_customers_to_erase(book).withColumn("dangles", lit(True))
    is_dangling = col("dangles")
    return (
        book.timeline("scd_id")
        .lookup(loans, "origination_date")
        .where(col("version.scd_id").isNotNull())
        .groupBy("customer_id", "version.scd_id", "version.risk_tier")
        .agg(count("*").alias("loans"), F.sum("principal_amount").alias("principal"))
        .join(erased, "customer_id", "left")
        .groupBy(fill_null("risk_tier", UNRESOLVED).alias("risk_tier"))
        .agg(
            F.sum("loans").alias("loan_count"),
            F.sum(when(is_dangling, col("loans")).otherwise(0)).alias("dangling_loans"),
            count(is_dangling).alias("dangling_keys"),
            total("principal", is_dangling).alias("dangling_principal"),
        )
    )


def linked_erasure_scope(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find all accounts that may belong to someone who requested erasure.

    Accounts are linked if they have ever used the same email address, ignoring case and
    surrounding whitespace. Links are transitive, and each connected component is identified by
    its smallest customer id.
    """
    book = Book(spark, data_dir, warehouse)
    versions = book.versions()
    emails = versions.select("customer_id", normalize_text("email").alias("email"))
    components = group_by_shared_values(
        emails.where("email != ''"), "customer_id", "email"
    )
    known_customers = versions.select("customer_id").distinct()
    requesters = _get_customers_to_erase(book).join(
        known_customers, "customer_id", "left_semi"
    )
    members = materialize(
        components.join(
            requesters.withColumn("requested", lit(True)), "customer_id", "full"
        ).select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            col("requested").isNotNull().alias("is_requested"),
        )
    )
    affected_groups = (
        members.groupBy("group_id")
        .agg(
            count("*").alias("group_size"), bool_or("is_requested").alias("is_reached")
        )
        .where("is_reached")
    )
    return salted_join(members, affected_groups, ["group_id"]).select(
        "customer_id", "group_id", "group_size", "is_requested"
    )


def _get_customers_to_erase(book: Book) -> DataFrame:
    requests = book.delivered("deletion_requests")
    return (
        requests.where(normalize_text("request_kind") == "erasure")
        .select("customer_id")
        .distinct()
    )

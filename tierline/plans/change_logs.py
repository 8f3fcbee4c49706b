"""Jobs that use change data capture (CDC) logs to recover history that periodic snapshots miss."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    lit,
    posexplode,
    struct,
    when,
)

from tierline.functions.time import get_month_ends
from tierline.functions.values import differs, fill_null, total
from tierline.operators.attribution import UNATTRIBUTED
from tierline.operators.change_log import (
    get_state_changes,
    get_states_before,
    build_versions_from_log,
)
from tierline.operators.ordered import OrderedRows, max_before
from tierline.operators.overlay import overlay_changes
from tierline.operators.skew import find_hot_join_keys
from tierline.plans.book import ACTIVE, CUSTOMER_LOG, LOAN_LOG, Book
from tierline.sources.schemas import CUSTOMER_ATTRIBUTES
from tierline.sources.warehouse import SNAPSHOTS, Warehouse

_INSERT = "I"


def history_from_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build ``snapshots.customers_from_changes`` with one version per state in the change log.

    Unlike a snapshot, this captures states that began and ended between two runs.
    """
    book = Book(spark, data_dir, warehouse)
    change_log = book.delivered("customer_changes")
    history = build_versions_from_log(
        change_log, CUSTOMER_LOG, list(CUSTOMER_ATTRIBUTES)
    )
    return book.warehouse.publish("customers_from_changes", history, SNAPSHOTS)


def loan_status_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    tracked: Sequence[str] = ("status",),
) -> DataFrame:
    """Build ``snapshots.loans_by_status``: the periods that each loan spent in each status.

    Each source loan is treated as a change at its load time, ordered before any logged change with
    the same timestamp. The output table name is derived from the ``tracked`` columns.
    """
    book = Book(spark, data_dir, warehouse)
    initial_load = book.loans().select(
        "loan_id", *tracked, col("_synced_at").alias(LOAN_LOG.time)
    )
    change_log = book.delivered("loan_changes").unionByName(
        initial_load, allowMissingColumns=True
    )
    history = build_versions_from_log(change_log, LOAN_LOG, tracked).drop("scd_id")
    return book.warehouse.publish("_".join(["loans_by", *tracked]), history, SNAPSHOTS)


def status_tier_timeline(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split each loan's change history into periods of constant customer, status and tier."""
    book = Book(spark, data_dir, warehouse)
    loan_log = book.delivered("loan_changes")
    customer_log = book.delivered("customer_changes")
    periods = build_versions_from_log(
        loan_log, LOAN_LOG, ["customer_id", "status"]
    ).drop("scd_id")
    # A deleted customer and a null tier are the same state here, so a change from one to the other
    # does not start a new period.
    tier_changes = get_state_changes(
        customer_log, CUSTOMER_LOG, CUSTOMER_LOG.value("risk_tier")
    )
    hot_keys = find_hot_join_keys(loan_log, customer_log, ["customer_id"])
    return overlay_changes(periods, tier_changes, "customer_id", hot_keys).select(
        "loan_id",
        "customer_id",
        "status",
        col("state").alias("risk_tier"),
        "valid_from",
        "valid_to",
    )


def attribution_as_known(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the tier known when each loan was booked with the tier actually in effect then.

    They differ for late-arriving customer changes, which took effect before the booking but arrived
    after it. Each change produces two events, one at its effective time and one at its arrival
    time, so a single scan forward-fills both tiers to the bookings.
    """
    book = Book(spark, data_dir, warehouse)
    change = struct(*CUSTOMER_LOG.order, CUSTOMER_LOG.value("risk_tier").alias("tier"))
    event_times = array("changed_at", greatest("changed_at", "_synced_at"))
    effective_kind, arrival_kind, booking_kind = range(3)
    changes = book.delivered("customer_changes").select(
        "customer_id",
        "change_id",
        posexplode(event_times).alias("kind", "moment"),
        change.alias("change"),
    )
    bookings = (
        book.delivered("loan_changes")
        .where(col(LOAN_LOG.op) == _INSERT)
        .select(
            "customer_id", "change_id", "loan_id", col("changed_at").alias("moment")
        )
        .withColumn("kind", lit(booking_kind))
    )
    events = changes.unionByName(bookings, allowMissingColumns=True)
    kind = col("kind")
    return (
        OrderedRows.of(events, ["customer_id"], ["moment", "kind", "change_id"])
        .scan(
            known=max_before(when(kind == arrival_kind, col("change"))),
            final=max_before(when(kind == effective_kind, col("change"))),
        )
        .rows()
        .where(kind == booking_kind)
        .select(
            "change_id",
            "loan_id",
            "customer_id",
            col("moment").alias("booked_at"),
            col("known.tier").alias("tier_as_known"),
            col("final.tier").alias("tier_final"),
            differs(col("known.tier"), col("final.tier")).alias("differs"),
        )
    )


def month_end_exposure(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    start: date = date(2025, 7, 1),
    end: date = date(2025, 12, 31),
) -> DataFrame:
    """Aggregate active loans by tier, using loan and customer state as of each month end."""
    book = Book(spark, data_dir, warehouse)
    month_ends = get_month_ends(start, end)
    cutoffs = [day + timedelta(days=1) for day in month_ends]
    columns = ["customer_id", "principal_amount", "status"]
    initial_loans = book.loans().where(col("status") == ACTIVE)
    loan_states = get_states_before(
        book.delivered("loan_changes"), LOAN_LOG, columns, cutoffs
    )
    tier_states = get_states_before(
        book.delivered("customer_changes"), CUSTOMER_LOG, ["risk_tier"], cutoffs
    )

    month_index = col("month")
    last_changes = col("last_changes")
    month_indices = lit(list(range(len(month_ends))))
    last_change = last_changes[month_index]
    loan = when(last_change.isNull(), col("loaded")).otherwise(last_change["state"])
    # Most loans never change. Pre-aggregate them under a null month, so that only the
    # per-customer totals are exploded across months.
    customer_totals = (
        initial_loans.select("loan_id", struct(*columns).alias("loaded"))
        .join(loan_states, "loan_id", "full")
        .withColumn(
            "month", explode_outer(when(last_changes.isNotNull(), month_indices))
        )
        .select("month", loan.alias("loan"))
        .where(col("loan.status") == ACTIVE)
        .groupBy("loan.customer_id", "month")
        .agg(count("*").alias("loans"), F.sum("loan.principal_amount").alias("amount"))
    )
    tier = fill_null(last_change["state"]["risk_tier"], UNATTRIBUTED)
    return (
        customer_totals.join(tier_states, "customer_id", "left")
        .withColumn(
            "month",
            explode(
                when(month_index.isNull(), month_indices).otherwise(array(month_index))
            ),
        )
        .groupBy("customer_id", "month", tier.alias("risk_tier"))
        .agg(F.sum("loans").alias("loans"), F.sum("amount").alias("amount"))
        .groupBy(lit(month_ends)[month_index].alias("month_end"), "risk_tier")
        .agg(
            F.sum("loans").alias("loan_count"),
            count("customer_id").alias("borrower_count"),
            total("amount").alias("principal"),
        )
    )

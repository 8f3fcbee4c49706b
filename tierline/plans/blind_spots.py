"""Detect changes that periodic timestamp-based snapshots fail to capture."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from tierline.functions.time import EPOCH, hours_between, timestamp_literal
from tierline.functions.values import (
    differs,
    first_matching_condition,
    pair_old_and_new_values,
    fill_null,
    total,
)
from tierline.functions.versions import VERSION_ORDER_COLUMNS, is_open
from tierline.operators.change_log import build_versions_from_log
from tierline.operators.matching import match_on_day
from tierline.operators.ordered import OrderedRows, next_row, max_before, previous
from tierline.operators.ranking import last_per_key
from tierline.operators.skew import find_hot_join_keys, salted_join
from tierline.plans.book import CUSTOMER_LOG, UNRESOLVED, Book
from tierline.scratch import materialize
from tierline.sources.schemas import CUSTOMER_ATTRIBUTES
from tierline.sources.warehouse import Warehouse


def extract_change_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Classify each customer's changes between consecutive extracts.

    Besides ``added``, ``removed`` and ``updated``, there are two kinds that snapshots mishandle:
    ``silent`` (attributes changed without a newer ``updated_at``) is missed, and ``touched``
    (a newer ``updated_at`` with unchanged attributes) creates a redundant version.
    """
    extracts = Book(spark, data_dir, warehouse).extracts
    run_calendar = materialize(
        _order_globally(extracts.select("extracted_at").distinct(), ["extracted_at"])
        .scan(before=previous("extracted_at"), after=next_row("extracted_at"))
        .rows()
        .select("before.extracted_at", "extracted_at", "after.extracted_at")
        .toDF("previous_run", "extracted_at", "next_run")
    )
    content = struct(*CUSTOMER_ATTRIBUTES, "_is_deleted").alias("content")
    states = extracts.select("customer_id", "extracted_at", "updated_at", content)
    ordered_states = OrderedRows.of(states, ["customer_id"], ["extracted_at"]).scan(
        old=previous("extracted_at", "updated_at", "content"),
        next=next_row("extracted_at"),
    )

    absent_in_prev_run = differs(col("old.extracted_at"), col("previous_run"))
    has_newer_timestamp = col("updated_at") > col("old.updated_at")
    content_changed = col("old").isNotNull() & differs(
        col("content"), col("old.content")
    )
    change_conditions = {
        "added": absent_in_prev_run,
        "updated": content_changed & has_newer_timestamp,
        "silent": content_changed,
        "touched": has_newer_timestamp,
    }
    absent_in_next_run = differs(col("next.extracted_at"), col("next_run"))
    tier = col("content.risk_tier")
    old_tier = when(~absent_in_prev_run, col("old.content.risk_tier"))
    findings = array(
        _finding_struct(
            "extracted_at", first_matching_condition(change_conditions), old_tier, tier
        ),
        _finding_struct(
            "next_run", when(absent_in_next_run, "removed"), tier, lit(None)
        ),
    )
    hot_keys = find_hot_join_keys(extracts, run_calendar, ["extracted_at"])
    return (
        salted_join(ordered_states.rows(), run_calendar, ["extracted_at"], hot=hot_keys)
        .select("customer_id", inline(findings))
        .where(col("change_kind").isNotNull())
        .select("extracted_at", "customer_id", "change_kind", "old_tier", "new_tier")
    )


def missed_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find risk tier periods that started and ended between two consecutive snapshot runs.

    Also count the loans originated in each period, which the snapshots attribute to another tier.
    """
    book = Book(spark, data_dir, warehouse)
    periods = build_versions_from_log(
        book.delivered("customer_changes"), CUSTOMER_LOG, ["risk_tier"]
    )
    closed_periods = periods.where(
        col("valid_to") <= book.extracts.agg(F.max("extracted_at")).scalar()
    )
    runs = book.extracts.selectExpr(
        "extracted_at AS valid_to", "extracted_at AS run"
    ).distinct()
    # Interleave periods with runs by end time. On a tie, the period sorts before the run.
    periods_and_runs = closed_periods.drop("scd_id").unionByName(
        runs, allowMissingColumns=True
    )
    missed = materialize(
        _order_globally(periods_and_runs, ["valid_to", "run", "customer_id"])
        .scan(last_run=max_before(col("run")))
        .rows()
        .where(col("last_run") < col("valid_from"))
        .drop("run", "last_run")
    )
    loans = book.loans().select("customer_id", "origination_date", "principal_amount")
    loan_totals = (
        match_on_day(
            loans,
            missed,
            "customer_id",
            "origination_date",
            ["valid_from"],
            how="inner",
        )
        .groupBy("customer_id", "valid_from")
        .agg(
            count("*").alias("loan_count"), total("principal_amount").alias("principal")
        )
    )
    return (
        missed.join(loan_totals, ["customer_id", "valid_from"], "left")
        .withColumnsRenamed({"valid_from": "started_at", "valid_to": "ended_at"})
        .select(
            "customer_id",
            "risk_tier",
            "started_at",
            "ended_at",
            "loan_count",
            "principal",
        )
        .fillna(0, ["loan_count", "principal"])
    )


def snapshot_drift(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List stale attributes of open versions that no snapshot run will correct.

    The source has a different value, but its ``updated_at`` is null or no later than the version's
    start. Fixing this requires a newer timestamp at the source, or a snapshot comparing columns.
    """
    book = Book(spark, data_dir, warehouse)
    attributes = struct(*CUSTOMER_ATTRIBUTES).alias("stored")
    open_versions = (
        book.versions()
        .where(is_open())
        .select("customer_id", *VERSION_ORDER_COLUMNS, attributes)
    )
    source = book.customers().select("customer_id", "updated_at", *CUSTOMER_ATTRIBUTES)
    return (
        last_per_key(open_versions, ["customer_id"], VERSION_ORDER_COLUMNS)
        .join(last_per_key(source, ["customer_id"], ["updated_at"]), "customer_id")
        .where(isnull("updated_at") | (col("updated_at") <= col("valid_from")))
        .select(
            "customer_id",
            "scd_id",
            inline(pair_old_and_new_values("stored", CUSTOMER_ATTRIBUTES)),
        )
        .where(differs(col("old_value"), col("new_value")))
        .withColumnsRenamed({"old_value": "stored_value", "new_value": "source_value"})
    )


def snapshot_cadence_loss(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    every_hours: Sequence[int] = (1, 6, 24, 7 * 24, 30 * 24),
) -> DataFrame:
    """Count the risk tier periods that snapshots would miss at each cadence, to help choose one.

    Runs are assumed to occur at multiples of ``every_hours`` since the Unix epoch. A closed period
    is missed if no run falls within it.
    """
    change_log = Book(spark, data_dir, warehouse).delivered("customer_changes")
    start_run_index, end_run_index = (
        ceil(
            hours_between(timestamp_literal(EPOCH), col(bound_col)) / col("every_hours")
        )
        for bound_col in ("valid_from", "valid_to")
    )
    return (
        build_versions_from_log(change_log, CUSTOMER_LOG, ["risk_tier"])
        .where(~is_open())
        .withColumn("every_hours", explode(lit(sorted(set(every_hours)))))
        .groupBy("every_hours", fill_null("risk_tier", UNRESOLVED).alias("risk_tier"))
        .agg(
            count("*").alias("ended_spells"),
            count_if(start_run_index == end_run_index).alias("missed_spells"),
        )
        .withColumn("missed_share", col("missed_spells") / col("ended_spells"))
    )


def _order_globally(df: DataFrame, order_by: Sequence[str]) -> OrderedRows:
    """Order all rows under a constant key. Large inputs are split across tasks like any hot key."""
    return OrderedRows.of(
        materialize(df.withColumn("_all", lit(0))), ["_all"], order_by
    )


def _finding_struct(
    run_col: str, change_kind: Column, old_tier: Column, new_tier: Column
) -> Column:
    return struct(
        col(run_col).alias("extracted_at"),
        change_kind.alias("change_kind"),
        old_tier.alias("old_tier"),
        new_tier.alias("new_tier"),
    )

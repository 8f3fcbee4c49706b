"""Incremental maintenance of the loan fact table, and jobs that flag attributions for review."""

from collections.abc import Iterator
from datetime import date, datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct, trunc

from tierline.functions.time import timestamp_literal
from tierline.functions.values import differs, fill_null
from tierline.functions.versions import is_open
from tierline.operators.change_log import get_newer_changes
from tierline.operators.ranking import last_per_key
from tierline.operators.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_join_keys,
    salted_join,
)
from tierline.operators.timeline import Timeline
from tierline.plans.book import LOAN_LOG, SNAPSHOT, Book
from tierline.scratch import materialize
from tierline.sources.schemas import LOAN_ATTRIBUTES
from tierline.sources.table import Table
from tierline.sources.warehouse import MARTS, SNAPSHOTS, STREAMS, Warehouse

MERGED_FACT = "fct_loans_merged"

_FACT = ("loan_id", *LOAN_ATTRIBUTES)
_LAST_CHANGE = (LOAN_LOG.op, *LOAN_LOG.order)
_FILE_METADATA_SCHEMA = (
    "file_path string, file_size bigint, file_modification_time timestamp"
)
_LOAN_COLUMNS = ("loan_id", "customer_id", "principal_amount", "origination_date")
_PERIODS = ("day", "week", "month", "quarter")
_TIER_SOURCE_COLUMNS = ("customer_id", "risk_tier", "updated_at")
_OLD_VERSION_RENAMES = {
    "customer_snapshot_key": "old_key",
    "risk_tier_at_origination": "old_tier",
}
# Ways to match a loan to a customer version, lowest priority first.
_MATCH_BASES = ["earliest", "previous", "exact"]


def enrich_loans(
    loans: DataFrame, timeline: Timeline, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add the surrogate key and tier of the customer version valid on each origination date."""
    return timeline.lookup(loans, "origination_date", hot_keys).select(
        *loans.columns,
        col("version.scd_id").alias("customer_snapshot_key"),
        col("version.risk_tier").alias("risk_tier_at_origination"),
    )


def reenrich_changed_loans(
    enriched_loans: DataFrame, timeline: Timeline, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return loans whose key or tier changes under ``timeline``, with ``old_key`` and ``old_tier``."""
    loans = enrich_loans(
        enriched_loans.withColumnsRenamed(_OLD_VERSION_RENAMES), timeline, hot_keys
    )
    return loans.where(
        differs(struct(*_OLD_VERSION_RENAMES), struct(*_OLD_VERSION_RENAMES.values()))
    )


def fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    period: str = "quarter",
) -> DataFrame:
    """Keep ``marts.fct_loans_merged`` current by merging the loan changes into it.

    Changes are merged in order of arrival, one commit per ``period`` (day, week, month or
    quarter), and only the changed loans are written. Each row remembers the change that made it,
    and deletes stay as tombstones, so a late older change can neither overwrite nor revive a
    loan. A later start corrects the loans to which a newer customer history gives another version.
    It then merges every file that it has not finished, whatever times the changes in it bear.
    """
    book = Book(spark, data_dir, warehouse)
    table, timeline = open_merged_fact(book)
    changes = book.delivered("loan_changes")
    merged_files = book.warehouse.table(
        "fct_loans_merged_files", STREAMS, _FILE_METADATA_SCHEMA
    )
    input_files = changes.select(
        *(f"_metadata.{name}" for name in merged_files.schema.names)
    )
    new_files = materialize(input_files.distinct().subtract(merged_files.read()))
    # The driver already holds the file listing, and the path filter makes Spark read only new files.
    paths = [path for (path,) in new_files.select("file_path").collect()]
    for batch in _split_by_arrival_period(
        changes.where(col("_metadata.file_path").isin(paths)), period
    ):
        applied_changes = table.read_with_superseded().where(
            col(LOAN_LOG.time).isNotNull()
        )
        newer_changes = get_newer_changes(
            batch.select(*_FACT, *_LAST_CHANGE), applied_changes, LOAN_LOG
        )
        hot_keys = find_hot_join_keys(batch, timeline.spans, ["customer_id"])
        table.upsert(
            enrich_loans(newer_changes, timeline.for_batch(batch), hot_keys), "loan_id"
        )
    if paths:
        merged_files.append(new_files)
    return table.read().where(~LOAN_LOG.is_delete()).drop(*_LAST_CHANGE)


def open_merged_fact(book: Book) -> tuple[Table, Timeline]:
    """Return the merged fact table and the customer timeline it is consistent with.

    The table is initialised from the loan source if it does not exist. Its catalog view excludes
    tombstones and the change metadata columns.
    """
    view_sql = f"SELECT * EXCEPT ({', '.join(_LAST_CHANGE)}) FROM stored WHERE op IS DISTINCT FROM 'D'"
    table = book.warehouse.kept_table(MERGED_FACT, MARTS, shown=view_sql)
    progress = {"history_commit": book.warehouse.table(SNAPSHOT, SNAPSHOTS).head.number}
    timeline = book.timeline("scd_id").stored()
    if not table.exists:
        empty_changes = (
            book.delivered("loan_changes").select(*_FACT, *_LAST_CHANGE).limit(0)
        )
        loans = empty_changes.unionByName(
            book.loans().select(*_FACT), allowMissingColumns=True
        )
        table.replace(enrich_loans(loans, timeline), progress=progress)
    elif progress != table.head.progress:
        hot_keys = find_hot_join_keys(
            table.read_with_superseded(), timeline.spans, ["customer_id"]
        )
        corrected_loans = reenrich_changed_loans(table.read(), timeline, hot_keys).drop(
            *_OLD_VERSION_RENAMES.values()
        )
        table.upsert(corrected_loans, "loan_id", progress=progress)
    return table, timeline


def fact_restatement(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the loans whose origination tier would be changed by a backdated tier update.

    The customer's latest update on or before the origination date applies, provided that it took
    effect within the validity period of the loan's customer version.
    """
    book = Book(spark, data_dir, warehouse)
    loans = book.loans().select(*_LOAN_COLUMNS)
    version_timeline = book.timeline("valid_from")
    updates = book.delivered("tier_updates").withColumns(
        {"valid_from": col("updated_at"), "valid_to": lit(None)}
    )
    order_by = ["updated_at", "update_id"]
    update_timeline = Timeline.of(
        updates, "customer_id", [*order_by, "new_tier"], order_by
    )
    loans_with_update = (
        update_timeline.lookup(loans, "origination_date")
        .select(*_LOAN_COLUMNS, col("version").alias("decision"))
        .where(col("decision").isNotNull())
    )
    hot_keys = find_hot_join_keys(loans, version_timeline.spans, ["customer_id"])
    old_tier = col("version.risk_tier")
    new_tier = col("decision.new_tier")
    return (
        version_timeline.lookup(loans_with_update, "origination_date", hot_keys)
        .where(col("decision.updated_at") >= col("version.valid_from"))
        .where(differs(old_tier, new_tier))
        .select(
            *_LOAN_COLUMNS, old_tier.alias("old_tier"), new_tier, "decision.update_id"
        )
    )


def snapshot_run_impact(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    run_at: datetime | None = None,
) -> DataFrame:
    """Dry-run the next snapshot and list the loans whose customer version would change.

    A version starts at the source's ``updated_at`` rather than the run time, so a run retroactively
    affects loans originated since then. ``run_at`` defaults to the latest extract's timestamp.
    """
    book = Book(spark, data_dir, warehouse)
    history = book.versions().select(
        "scd_id", *_TIER_SOURCE_COLUMNS, "valid_from", "valid_to"
    )
    source, loans = book.customers().select(*_TIER_SOURCE_COLUMNS), book.loans().select(
        *_LOAN_COLUMNS
    )
    changed_customers = materialize(
        _find_customers_with_pending_changes(history, source)
    )
    history, source, loans = (
        salted_join(df, changed_customers, ["customer_id"], "left_semi")
        for df in (history, source, loans)
    )

    scratch_snapshot = Book(spark, data_dir).snapshot()
    scratch_snapshot.adopt(history)
    old_timeline = Timeline.of(
        scratch_snapshot.read(), "customer_id", ["scd_id", "risk_tier"]
    )
    if run_at := run_at or book.last_run_time():
        scratch_snapshot.run(source, run_at)
    new_timeline = Timeline.of(
        scratch_snapshot.read(), "customer_id", ["scd_id", "risk_tier"]
    )
    hot_keys = find_hot_keys(book.loans(), ["customer_id"])
    return reenrich_changed_loans(
        enrich_loans(loans, old_timeline, hot_keys), new_timeline, hot_keys
    ).toDF(*_LOAN_COLUMNS, "old_key", "old_tier", "new_key", "new_tier")


def attribution_fallback(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign each loan the nearest known tier and record the match type in ``basis``.

    The basis is ``exact`` if a version covers the origination date, ``previous`` if one started
    before it, ``earliest`` if the customer's history starts later, and ``none`` otherwise. Versions
    are added to the timeline once per basis, over the date range where that basis applies, so a
    single lookup finds the highest-priority match.
    """
    book = Book(spark, data_dir, warehouse)
    start = col("valid_from")
    unbounded = lit(None)
    versions = book.versions().select(
        "customer_id",
        "scd_id",
        "risk_tier",
        start.alias("started_at"),
        "valid_from",
        "valid_to",
    )
    versions_with_age = versions.withColumn("age", timestamp_literal(date.max) - start)
    candidates = {
        "exact": versions,
        "previous": versions.withColumn("valid_to", unbounded),
        "earliest": last_per_key(versions_with_age, ["customer_id"], ["age", "scd_id"])
        .withColumns({"valid_from": unbounded, "valid_to": unbounded})
        .drop("age"),
    }
    exact, previous, earliest = (
        df.withColumn("strength", lit(_MATCH_BASES.index(basis)))
        for basis, df in candidates.items()
    )
    timeline = Timeline.of(
        exact.unionByName(previous).unionByName(earliest),
        "customer_id",
        ["strength", "scd_id", "risk_tier"],
        ["strength", "started_at", "scd_id"],
    )
    loans = book.loans().select("loan_id", "customer_id", "origination_date")
    return timeline.lookup(loans, "origination_date").select(
        "loan_id",
        col("version.scd_id").alias("customer_snapshot_key"),
        "version.risk_tier",
        fill_null(get(lit(_MATCH_BASES), "version.strength"), "none").alias("basis"),
    )


def change_day_loans(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List the loans originated on a day when their customer's tier changed.

    Origination dates have no time component, so these loans get the new tier by convention, even
    if they were signed before the change.
    """
    book = Book(spark, data_dir, warehouse)
    tier_before = col("before.risk_tier")
    tier_assigned = col("version.risk_tier")
    tier_changes = (
        book.timeline("valid_from")
        .turns()
        .where(col("before").isNotNull() & col("version").isNotNull())
        .where(differs(tier_before, tier_assigned))
        .select(
            "customer_id",
            col("day").alias("origination_date"),
            tier_before.alias("tier_before"),
            tier_assigned.alias("tier_assigned"),
            col("version.valid_from").alias("changed_at"),
        )
    )
    loans = book.loans().select(
        "loan_id", "customer_id", "origination_date", "principal_amount"
    )
    return salted_join(loans, tier_changes, ["customer_id", "origination_date"])


def _find_customers_with_pending_changes(
    history: DataFrame, source: DataFrame
) -> DataFrame:
    """Return customers inserted, deleted or updated in the source relative to the open versions."""
    open_versions = history.where(is_open()).select("customer_id", "valid_from")
    source_timestamps = source.select("customer_id", "updated_at")
    is_up_to_date = F.max("updated_at") <= F.min("valid_from")
    return (
        open_versions.unionByName(source_timestamps, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(is_up_to_date.alias("is_settled"))
        .where("is_settled IS NOT TRUE")
        .select("customer_id")
    )


def _split_by_arrival_period(changes: DataFrame, period: str) -> Iterator[DataFrame]:
    """Yield one batch of changes per non-empty arrival period, in chronological order."""
    if period not in _PERIODS:
        raise ValueError(f"period must be one of {_PERIODS}")
    arrival_time = col("_synced_at")
    period_start = (
        arrival_time.cast("date")
        if period == "day"
        else trunc(arrival_time.cast("date"), period)
    )
    # This collects one row per period, so it scales with the date range rather than the log size.
    starts = sorted(
        start for (start,) in changes.select(period_start).distinct().collect()
    )
    for start, end in zip_longest(starts, starts[1:]):
        batch = changes.where(arrival_time >= timestamp_literal(start))
        yield batch.where(arrival_time < timestamp_literal(end)) if end else batch

"""Batch tier updates and hard deletes applied to ``raw.customers``."""

import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tierline.errors import report_check_failure
from tierline.plans.book import HIGH_RISK, PREMIUM, STANDARD, Book
from tierline.scratch import materialize
from tierline.sources.delivered import get_latest_extract
from tierline.sources.warehouse import RAW, Warehouse

log = logging.getLogger(__name__)


class TierMove(NamedTuple):
    """A request to move a number of ``customers`` from ``tier`` to ``new_tier``."""

    tier: str
    new_tier: str
    customers: int

    @classmethod
    def parse(cls, text: str) -> "TierMove":
        """Parse a move in the format ``tier:new_tier:customers``."""
        tier, new_tier, customer_count = text.split(":")
        return cls(tier, new_tier, int(customer_count))


ROUTINE_MOVES = (TierMove(HIGH_RISK, STANDARD, 3), TierMove(STANDARD, PREMIUM, 2))


def tier_change_candidates(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    moves: Sequence[TierMove] = ROUTINE_MOVES,
    strict: bool = False,
) -> DataFrame:
    """Select the customers with the lowest IDs for each move in a tier-change batch.

    A batch is all or nothing: if any move has too few candidates, the result is empty and a check
    failure reports the candidate count for each move.
    """
    if len({move.tier for move in moves}) < len(moves):
        raise ValueError("a batch can hold only one move out of each tier")
    customers = (
        Book(spark, data_dir, warehouse).customers().select("customer_id", "risk_tier")
    )
    candidate_dfs = (
        customers.where(col("risk_tier") == move.tier)
        .distinct()
        .orderBy("customer_id")
        .limit(move.customers)
        .withColumn("new_tier", lit(move.new_tier))
        for move in moves
    )
    batch = materialize(reduce(DataFrame.unionByName, candidate_dfs))
    counts = dict(batch.groupBy("risk_tier").count().collect())
    if all(counts.get(move.tier, 0) >= move.customers for move in moves):
        return batch
    summary = ", ".join(
        f"{counts.get(m.tier, 0)} {m.tier} for {m.customers} moves" for m in moves
    )
    report_check_failure(f"too few customers for the batch: {summary}", strict)
    return batch.limit(0)


def apply_tier_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply pending tier updates to the customer source, and return the updated table."""
    book = Book(spark, data_dir, warehouse)
    update_tiers(book, book.delivered("tier_updates"))
    return book.warehouse.table("customers", RAW).read()


def apply_hard_deletes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Delete customers with a deletion request from the source, and return the updated table."""
    book = Book(spark, data_dir, warehouse)
    delete_customers(book, book.delivered("deletion_requests"))
    return book.warehouse.table("customers", RAW).read()


def stored_customers(book: Book) -> DataFrame:
    """Return ``raw.customers``, first loading it from the latest extract if missing or stale."""
    if book.stores_customers():
        return book.warehouse.table("customers", RAW).read()
    return book.store_customers(get_latest_extract(book.extracts).distinct())


def update_tiers(book: Book, updates: DataFrame) -> int:
    """Commit a batch of tier updates, and return the number of customers updated.

    A customer's highest ``update_id`` unconditionally overwrites ``risk_tier`` and ``updated_at``.
    """
    latest_updates = updates.groupBy("customer_id").agg(
        F.max(struct("update_id", "new_tier", "updated_at")).alias("decision")
    )
    has_update = col("decision").isNotNull()
    observation = Observation()
    columns = {"risk_tier": "decision.new_tier", "updated_at": "decision.updated_at"}
    updated_df = (
        stored_customers(book)
        .join(latest_updates, "customer_id", "left")
        .observe(observation, count_if(has_update).alias("updated"))
        .withColumns(
            {
                old: when(has_update, col(new)).otherwise(col(old))
                for old, new in columns.items()
            }
        )
    )
    book.warehouse.publish("customers", updated_df.drop("decision"), RAW)
    log.info("updated %d customers", observation.get["updated"])
    return observation.get["updated"]


def delete_customers(book: Book, requests: DataFrame) -> int:
    """Commit a hard delete of the requested customers, and return the number deleted."""
    delete_keys = (
        requests.select("customer_id").distinct().withColumn("requested", lit(True))
    )
    observation = Observation()
    remaining_df = (
        stored_customers(book)
        .join(delete_keys, "customer_id", "left")
        .observe(observation, count("requested").alias("deleted"))
        .where(col("requested").isNull())
    )
    book.warehouse.publish("customers", remaining_df.drop("requested"), RAW)
    log.info("deleted %d customers", observation.get["deleted"])
    return observation.get["deleted"]

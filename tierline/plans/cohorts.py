"""Monthly and quarterly customer tier transitions."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tierline.functions.time import get_month_ends, get_quarter_ends
from tierline.functions.values import differs, fill_null
from tierline.plans.book import EXITED, TIERS, UNRESOLVED, Book
from tierline.session import create_small_df
from tierline.sources.warehouse import Warehouse

START, END = date(2023, 1, 1), date(2024, 12, 31)


def month_end_tier_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    start: date = START,
    end: date = END,
) -> DataFrame:
    """Count customers per tier at each month end, with entries and exits since the previous one.

    Each count equals the previous month's plus the entries minus the exits.
    """
    transitions = _count_tier_transitions(
        Book(spark, data_dir, warehouse), get_month_ends(_previous_day(start), end)
    )
    changed_count = when(differs(col("before"), col("state")), col("keys")).otherwise(0)
    stack_expr = "stack(2, state, keys, movers, 0L, before, 0L, 0L, movers)"
    count_columns = ["customer_count", "entered_count", "left_count"]
    return (
        transitions.withColumn("movers", changed_count)
        .select(
            col("day").alias("month_end"),
            expr(stack_expr).alias("risk_tier", *count_columns),
        )
        .where(col("risk_tier").isNotNull())
        .groupBy("month_end", "risk_tier")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )


def tier_transition_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    start: date = START,
    end: date = END,
) -> DataFrame:
    """Compute the share of each tier's customers that ended each quarter in each tier or exited."""
    transitions = _count_tier_transitions(
        Book(spark, data_dir, warehouse), get_quarter_ends(_previous_day(start), end)
    )
    cohort_size = F.sum("customer_count").over(
        Window.partitionBy("quarter_end", "from_tier")
    )
    return (
        transitions.where(col("before").isNotNull())
        .groupBy(
            col("day").alias("quarter_end"),
            col("before").alias("from_tier"),
            fill_null("state", EXITED).alias("to_tier"),
        )
        .agg(F.sum("keys").alias("customer_count"))
        .withColumn("rate", col("customer_count") / cohort_size)
    )


def tier_mix_projection(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    *,
    start: date = START,
    end: date = END,
    quarters: int = 20,
) -> DataFrame:
    """Project customer counts per tier from ``end``, using historical quarterly transition rates.

    The model is a Markov chain over the three tiers and ``Exited``, an absorbing state that also
    covers unrecognised tiers. Spark aggregates the history to the sixteen state pairs, and the
    chain is evaluated on the driver.
    """
    states = [*TIERS, EXITED]
    quarter_ends = get_quarter_ends(_previous_day(start), end)
    tier = col("version.risk_tier")
    count_at_end = when(col("day") == lit(quarter_ends[-1]), col("keys")).otherwise(0)
    transitions = (
        Book(spark, data_dir, warehouse)
        .timeline()
        .transitions(quarter_ends, when(tier.isin(*TIERS), tier).otherwise(EXITED))
        .groupBy("before", "state")
        .agg(F.sum("keys"), F.sum(count_at_end))
        .collect()
    )
    transition_counts = np.zeros((len(states), len(states)))
    initial_counts = np.zeros(len(states))
    for from_state, to_state, count, customers_at_end in transitions:
        if from_state != EXITED:
            transition_counts[states.index(from_state), states.index(to_state)] = count
        if to_state != EXITED:
            initial_counts[states.index(to_state)] += customers_at_end
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = [
        {"quarters_ahead": step, "state": state, "expected_customers": expected}
        for step in range(quarters + 1)
        for state, expected in zip(
            states,
            initial_counts @ np.linalg.matrix_power(transition_matrix, step),
            strict=True,
        )
    ]
    return create_small_df(
        spark, rows, "quarters_ahead int, state string, expected_customers double"
    )


def _previous_day(day: date) -> date:
    return day - timedelta(days=1)


def _count_tier_transitions(book: Book, dates: list[date]) -> DataFrame:
    """Count customers by tier pair on consecutive ``dates``; the tier is null without a version."""
    tier = when(col("version").isNotNull(), fill_null("version.risk_tier", UNRESOLVED))
    return book.timeline().transitions(dates, tier)

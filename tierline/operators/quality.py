"""Declarative column tests, source reconciliation and source freshness checks."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tierline.functions.values import differs, first_matching_condition, total

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
MATCHED, ORPHANED = "matched", "orphaned"


@dataclass(frozen=True)
class ColumnTest:
    """A single-column test, created by ``unique``, ``not_null`` or ``accepted_values``."""

    column: str
    name: str
    values: tuple = ()


def unique(column: str) -> ColumnTest:
    """Create a test that counts one failure per duplicated non-null value."""
    return ColumnTest(column, UNIQUE)


def not_null(column: str) -> ColumnTest:
    """Create a test that counts one failure per null."""
    return ColumnTest(column, NOT_NULL)


def accepted_values(column: str, values: Sequence) -> ColumnTest:
    """Create a test that counts one failure per row with a non-null value outside ``values``."""
    return ColumnTest(column, ACCEPTED_VALUES, tuple(values))


def run_tests(
    tables: Mapping[str, DataFrame], tests: Mapping[str, Sequence[ColumnTest]]
) -> DataFrame:
    """Run the column tests and return one row per test.

    The output columns are ``model``, ``column_name``, ``test_name``, ``failures`` and ``status``.
    A table's row-level tests share one scan. Each uniqueness test shuffles only its own column.
    """
    results = []
    for model, model_tests in tests.items():
        df = tables[model]
        if row_tests := [test for test in model_tests if test.name != UNIQUE]:
            results.append(_count_failures(df, model, row_tests))
        for test in model_tests:
            if test.name == UNIQUE:
                value_counts = df.groupBy(test.column).agg(
                    count(test.column).alias("_occurrences")
                )
                results.append(_count_failures(value_counts, model, [test]))
    status = when(col("failures") == 0, "pass").otherwise("fail")
    return reduce(DataFrame.unionByName, results).withColumn("status", status)


def reconcile(
    source: DataFrame, models: Mapping[str, DataFrame], key: str, amount_column: str
) -> DataFrame:
    """Check that each model has every source ``key`` exactly once, with a matching amount.

    Models flag rows with an unmatched foreign key in an ``orphaned`` column. The result has one row
    per ``model`` and ``outcome``, with ``keys``, ``source_total`` and ``model_total``. All tables
    are unioned into one aggregation, which reads the source once and avoids skewed joins.
    """
    tables = [source.withColumn(ORPHANED, lit(False)), *models.values()]
    tagged_tables = (
        df.select(key, amount_column, ORPHANED, lit(i).alias("side"))
        for i, df in enumerate(tables)
    )

    def summarize_table(index: int, model: str) -> Column:
        in_table = col("side") == index
        return struct(
            lit(model).alias("model"),
            count_if(in_table).alias("copies"),
            F.sum(when(in_table, col(amount_column))).alias("amount"),
            bool_or(in_table & col(ORPHANED)).alias(ORPHANED),
        )

    outcomes = {
        "missing": col("copies") == 0,
        "unknown": col("source.copies") == 0,
        "repeated": col("copies") > 1,
        "altered": differs(col("amount"), col("source.amount")),
        ORPHANED: col(ORPHANED),
        MATCHED: lit(True),
    }
    model_summaries = array(
        *(summarize_table(index, model) for index, model in enumerate(models, 1))
    )
    return (
        reduce(DataFrame.unionByName, tagged_tables)
        .groupBy(key)
        .agg(
            summarize_table(0, "source").alias("source"),
            model_summaries.alias("tallies"),
        )
        .select("source", inline("tallies"))
        .where(col("copies") + col("source.copies") > 0)
        .groupBy("model", first_matching_condition(outcomes).alias("outcome"))
        .agg(
            count("*").alias("keys"),
            total("source.amount").alias("source_total"),
            total("amount").alias("model_total"),
        )
    )


def freshness_status(
    age_hours: Column, warn_hours: float, error_hours: float
) -> Column:
    """Return ``pass``, ``warn`` or ``error``. An age equal to a threshold does not trigger it."""
    return (
        when(age_hours > error_hours, "error")
        .when(age_hours > warn_hours, "warn")
        .when(age_hours.isNotNull(), "pass")
        .otherwise("error")
    )


def _count_failures(
    df: DataFrame, model: str, tests: Sequence[ColumnTest]
) -> DataFrame:
    results = (
        struct(
            lit(model).alias("model"),
            lit(test.column).alias("column_name"),
            lit(test.name).alias("test_name"),
            count_if(_failure_condition(test)).alias("failures"),
        )
        for test in tests
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def _failure_condition(test: ColumnTest) -> Column:
    if test.name == UNIQUE:
        return col("_occurrences") > 1
    if test.name == NOT_NULL:
        return col(test.column).isNull()
    return ~col(test.column).isin(*test.values)

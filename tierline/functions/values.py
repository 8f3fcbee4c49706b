"""Column and SQL helpers for amounts, labels and text."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    struct,
    translate,
    trim,
    when,
)

TOTAL_TYPE = "decimal(38,2)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def make_unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``candidate`` until it matches no existing name, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the decimal sum of ``amount``, optionally filtered by ``where``, or 0 if empty."""
    amount = col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else when(where, amount)
    return coalesce(F.sum(filtered_amount), lit(0)).cast(TOTAL_TYPE)


def fill_null(column: Column | str, label: str) -> Column:
    """Replace nulls in the column with ``label``."""
    return coalesce(column, lit(label))


def differs(left: Column, right: Column) -> Column:
    """Compare two columns for null-safe inequality."""
    return ~left.eqNullSafe(right)


def normalize_text(column: str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)


def pair_old_and_new_values(old_struct: str, columns: Iterable[str]) -> Column:
    """Return an array pairing each column with the same field of ``old_struct``, as strings."""
    pairs = (
        struct(
            lit(name).alias("attribute_name"),
            col(old_struct)[name].cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in columns
    )
    return array(*pairs)


def first_matching_condition(conditions: dict[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def all_matching_conditions(conditions: dict[str, Column]) -> Column:
    """Return an array of the names of all true conditions."""
    names = (
        when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return array_remove(array(*names), "")

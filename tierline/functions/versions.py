"""Expressions for the SCD Type 2 columns ``scd_id``, ``valid_from`` and ``valid_to``.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, md5

from tierline.functions.time import format_timestamp

# When versions overlap, the one that sorts last by these columns takes precedence.
VERSION_ORDER_COLUMNS = ("valid_from", "scd_id")


def surrogate_key(key: Column, valid_from: Column) -> Column:
    """Return the MD5 of ``<key>|<valid_from>`` as a surrogate key that is stable across replays."""
    return md5(concat_ws("|", key.cast("string"), format_timestamp(valid_from)))


def is_open() -> Column:
    """Return whether the version is open (``valid_to`` is null)."""
    return col("valid_to").isNull()


def ends_after(timestamp: Column) -> Column:
    """Return whether the version is open or ends after ``timestamp``."""
    return is_open() | (col("valid_to") > timestamp)


def ends_at_or_after(timestamp: Column) -> Column:
    """Return whether the version is open or ends at or after ``timestamp``."""
    return is_open() | (col("valid_to") >= timestamp)


def has_duration() -> Column:
    """Return whether the validity interval is neither empty nor inverted."""
    return ends_after(col("valid_from"))


def is_valid_at(timestamp: Column) -> Column:
    """Return whether the validity interval contains ``timestamp``."""
    return (col("valid_from") <= timestamp) & ends_after(timestamp)

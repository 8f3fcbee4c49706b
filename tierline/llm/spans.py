"""Helpers for span columns: arrays of ``kind``, ``start`` and exclusive ``end``, in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first's kind."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = text.substr(acc.end + 1, span.start - acc.end)
        redacted = concat(acc.text, gap, lit("["), upper(span.kind), lit("]"))
        return struct(
            when(span.start >= acc.end, redacted).otherwise(acc.text).alias("text"),
            greatest(acc.end, span.end).alias("end"),
        )

    def to_sort_key(span: Column) -> Column:
        return struct(*(span[field].alias(field) for field in ("start", "end", "kind")))

    return aggregate(
        sort_array(transform(spans, to_sort_key)),
        struct(lit("").alias("text"), lit(0).alias("end")),
        redact_span,
        lambda acc: concat(acc.text, substr(text, acc.end + 1)),
    )

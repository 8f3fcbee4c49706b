"""Parse raw text lines into typed records, with no coercion and a reason for every rejection.

Spark's built-in CSV and JSON readers accept ``1.2e6`` as a decimal or ``2`` as a string, and do not
report which field made a line malformed. These readers use Spark's split, variant and cast
functions instead. Both take rows of ``line_id``, ``file_name`` and ``raw_line``, and add the
declared columns and a ``reason``, which is null for a valid line. The first declared column is
the record's key and is required; the others are nullable.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    explode,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    nullif,
    schema_of_variant,
    size,
    split,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tierline.functions.values import differs, first_matching_condition, quoted
from tierline.operators.ranking import last_per_key

# The only string formats accepted for each data type.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "bigint": r"[0-9]{1,18}",
    "decimal(14,2)": r"-?[0-9]{1,12}(\.[0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
# Types with a native JSON representation. All others are encoded as JSON strings.
_JSON_TYPES = {"bigint": "BIGINT", "boolean": "BOOLEAN"}


def read_delimited(lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse unquoted comma-separated fields, trimming padding and treating empty fields as null.

    ``reason`` is ``field_count`` or the name of the leftmost field that is invalid for its type.
    """
    raw_values = {
        name: nullif(btrim(get("_fields", position), lit(" \r")), lit(""))
        for position, name in enumerate(columns)
    }
    fields_df = lines_df.withColumn("_fields", split("raw_line", ",", len(columns) + 1))
    return _validate_fields(
        fields_df.withColumns(raw_values),
        {"field_count": differs(size("_fields"), lit(len(columns)))},
        {
            name: _parse_text_value(col(name), data_type)
            for name, data_type in columns.items()
        },
    )


def read_json(lines_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Parse one strict JSON object per line; extra keys are ignored and missing keys are null.

    ``reason`` is ``not_an_object`` or the name of the first column with an invalid value.
    """
    # The parser stops at the end of the first value. Wrap the line in an array, followed by a
    # checksum, to detect trailing content.
    checksum = xxhash64("raw_line")
    wrapped = concat(lit("["), "raw_line", lit(","), checksum.cast("string"), lit("]"))
    is_single_value = try_variant_get("_parsed", "$[1]", "bigint").eqNullSafe(checksum)
    struct_type = f"struct<{', '.join(f'{quoted(name)}: variant' for name in columns)}>"

    def get_field(name: str) -> Column:
        value = col("_members")[name]
        return when(~is_variant_null(value), value)

    parsed_df = lines_df.withColumn("_parsed", try_parse_json(wrapped)).withColumn(
        "_members", try_variant_get("_parsed", "$[0]", struct_type)
    )
    return _validate_fields(
        parsed_df.withColumns({name: get_field(name) for name in columns}),
        {"not_an_object": isnull("_members") | ~is_single_value},
        {
            name: _parse_json_value(col(name), data_type)
            for name, data_type in columns.items()
        },
    )


def loaded(validated_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return the valid records, deduplicated to the last delivered line for each key."""
    key = next(iter(columns))
    valid_df = validated_df.where(col("reason").isNull()).select(*columns, "line_id")
    return last_per_key(valid_df, [key], ["line_id"]).drop("line_id")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their ``reason``."""
    rejected_df = validated_df.where(col("reason").isNotNull())
    return rejected_df.select("line_id", "file_name", "raw_line", "reason")


def _parse_text_value(text: Column, data_type: str) -> Column:
    if data_type == "string":
        return text
    return when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )


def _parse_json_value(value: Column, data_type: str) -> Column:
    json_type = schema_of_variant(value)
    if data_type in _JSON_TYPES:
        return when(json_type == _JSON_TYPES[data_type], value.cast(data_type))
    return _parse_text_value(
        when(json_type == "STRING", value.cast("string")), data_type
    )


def _validate_fields(
    fields_df: DataFrame,
    structural_errors: Mapping[str, Column],
    typed_exprs: Mapping[str, Column],
) -> DataFrame:
    """Replace raw fields with typed values and set ``reason`` to the first failed check."""
    key, *nullable_names = typed_exprs
    typed_cols = {name: col(f"_typed_{name}") for name in typed_exprs}
    errors = {**structural_errors, key: typed_cols[key].isNull()}
    errors |= {
        name: isnotnull(name) & typed_cols[name].isNull() for name in nullable_names
    }
    return fields_df.withColumns(
        {f"_typed_{name}": typed_exprs[name] for name in typed_exprs}
    ).select(
        "line_id",
        "file_name",
        "raw_line",
        *(typed_cols[name].alias(name) for name in typed_exprs),
        # The generator blocks predicate pushdown, which would repeat all the parsing.
        explode(array(first_matching_condition(errors))).alias("reason"),
    )

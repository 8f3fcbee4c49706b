"""Explicit schemas for the lender's source tables. Schemas are never inferred from the files."""

CUSTOMER_ATTRIBUTES = {
    "full_name": "string",
    "email": "string",
    "city": "string",
    "risk_tier": "string",
    "member_since": "date",
}
LOAN_ATTRIBUTES = {
    "customer_id": "bigint",
    "loan_type": "string",
    "principal_amount": "decimal(14,2)",
    "origination_date": "date",
    "status": "string",
}

CUSTOMERS_SCHEMA = {
    "customer_id": "bigint",
    **CUSTOMER_ATTRIBUTES,
    "updated_at": "timestamp_ntz",
    "_synced_at": "timestamp_ntz",
    "_is_deleted": "boolean",
}
LOANS_SCHEMA = {"loan_id": "bigint", **LOAN_ATTRIBUTES, "_synced_at": "timestamp_ntz"}
CUSTOMER_VERSIONS_SCHEMA = {
    "scd_id": "string",
    **CUSTOMERS_SCHEMA,
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
}

_CDC_METADATA_SCHEMA = {
    "change_id": "bigint",
    "op": "string",
    "changed_at": "timestamp_ntz",
    "_synced_at": "timestamp_ntz",
}
_RAW_LINE_SCHEMA = {"line_id": "bigint", "file_name": "string", "raw_line": "string"}

SOURCE_SCHEMAS = {
    "raw_loans": LOANS_SCHEMA,
    "customer_extracts": {"extracted_at": "timestamp_ntz", **CUSTOMERS_SCHEMA},
    "customer_versions": CUSTOMER_VERSIONS_SCHEMA,
    "customer_changes": {
        **_CDC_METADATA_SCHEMA,
        "customer_id": "bigint",
        **CUSTOMER_ATTRIBUTES,
    },
    "loan_changes": {**_CDC_METADATA_SCHEMA, "loan_id": "bigint", **LOAN_ATTRIBUTES},
    "tier_updates": {
        "update_id": "bigint",
        "customer_id": "bigint",
        "new_tier": "string",
        "updated_at": "timestamp_ntz",
        "reason": "string",
    },
    "deletion_requests": {
        "request_id": "bigint",
        "customer_id": "bigint",
        "request_kind": "string",
        "requested_at": "timestamp_ntz",
    },
    "loan_lines": _RAW_LINE_SCHEMA,
    "customer_lines": _RAW_LINE_SCHEMA,
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

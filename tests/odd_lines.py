"""Synthetic raw input lines for ingestion tests, most of them intentionally malformed.

Each line is paired with its expected rejection reason, or ``None`` if it must load successfully.
"""

LOAN_LINES = [
    ("1,7,Home,1200.5,2024-02-29,active,2025-03-09 02:30:00", None),
    (" 001 , 8 ,home,-0.01, 2024-03-01 ,ACTIVE,2025-01-01 00:00:00\r", None),
    ("2,,,,,,", None),
    (
        "999999999999999999,0,\tAuto,999999999999.99,0001-01-01,x,9999-12-31 23:59:59",
        None,
    ),
    (None, "field_count"),
    ("", "field_count"),
    ("3,7,Home,1,2024-01-01,active", "field_count"),
    ('3,7,"Home,Auto",1,2024-01-01,active,', "field_count"),
    (
        "loan_id,customer_id,loan_type,principal_amount,origination_date,status,x",
        "loan_id",
    ),
    (",7,,,,,", "loan_id"),
    ("-3,x,,,,,", "loan_id"),
    ("1234567890123456789,,,,,,", "loan_id"),
    ("٣,,,,,,", "loan_id"),
    ("3\n,,,,,,", "loan_id"),
    ("3,+7,,,,,", "customer_id"),
    ("3,\t7,,,,,", "customer_id"),
    ("1,7,,1.2e6,,,", "principal_amount"),
    ("3,7,,1.005,,,", "principal_amount"),
    ("3,7,,.5,,,", "principal_amount"),
    ("3,7,,1000000000000,,,", "principal_amount"),
    ("3,7,,1,2023-02-29,,", "origination_date"),
    ("3,7,,1,2023-2-9,,", "origination_date"),
    ("3,7,,1,,,2025-01-01 24:00:00", "_synced_at"),
    ("3,7,,1,,,2025-01-01T10:00:00", "_synced_at"),
    ("3,7,,1,,,2025-01-01", "_synced_at"),
]

CUSTOMER_LINES = [
    (
        '{"customer_id": 1, "full_name": "First", "city": "Pune", "_is_deleted": true}',
        None,
    ),
    (
        ' {"customer_id": 1, "full_name": " \\u00c5sa \\"Å\\"\\t", "notes": {"a": [1]}} ',
        None,
    ),
    (
        '{"customer_id": -9223372036854775808, "email": null, "City": 3, "city": ""}',
        None,
    ),
    (
        '{"customer_id": 2, "member_since": "2024-02-29", "updated_at": "2025-03-09 02:30:00"}',
        None,
    ),
    (None, "not_an_object"),
    (" ", "not_an_object"),
    ("17", "not_an_object"),
    ('[{"customer_id": 3}]', "not_an_object"),
    ('{"customer_id": 3, "city": "Pu', "not_an_object"),
    ("{'customer_id': 3}", "not_an_object"),
    ('{"customer_id": 3} and more', "not_an_object"),
    ('{"customer_id": 3}, {"customer_id": 4}', "not_an_object"),
    ('{"customer_id": 3, "customer_id": 4}', "not_an_object"),
    ("{}", "customer_id"),
    ('{"Customer_ID": 3}', "customer_id"),
    ('{"customer_id": "3"}', "customer_id"),
    ('{"customer_id": 3.0}', "customer_id"),
    ('{"customer_id": 9223372036854775808}', "customer_id"),
    ('{"customer_id": 1, "full_name": 2}', "full_name"),
    ('{"customer_id": 3, "city": ["Pune"]}', "city"),
    ('{"customer_id": 3, "member_since": "2023-02-29"}', "member_since"),
    ('{"customer_id": 3, "member_since": ""}', "member_since"),
    ('{"customer_id": 3, "updated_at": "2025-01-01 10:00"}', "updated_at"),
    ('{"customer_id": 3, "_synced_at": 1735689600}', "_synced_at"),
    ('{"customer_id": 3, "_is_deleted": "false"}', "_is_deleted"),
]


def delivered(lines):
    """Return the lines as raw records from a single source file."""
    return [
        {"line_id": line_id, "file_name": "delivery.txt", "raw_line": line}
        for line_id, line in enumerate(lines)
    ]

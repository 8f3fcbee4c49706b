WITH source AS (SELECT DISTINCT * FROM customer_extracts)
SELECT
    md5(customer_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
    customer_id, full_name, email, city, risk_tier, member_since,
    updated_at, _synced_at, _is_deleted, valid_from, valid_to
FROM $versions_by_stamp

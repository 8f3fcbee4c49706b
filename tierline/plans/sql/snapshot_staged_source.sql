WITH source AS (SELECT DISTINCT * FROM customer_extracts WHERE NOT _is_deleted)
SELECT customer_id, risk_tier, valid_from, valid_to FROM $versions_by_stamp

-- The customer source as the last extract found it, repeats included.
SELECT
    customer_id, full_name, email, city, risk_tier, member_since,
    updated_at, _synced_at, _is_deleted
FROM customer_extracts
WHERE extracted_at = (SELECT max(extracted_at) FROM customer_extracts)

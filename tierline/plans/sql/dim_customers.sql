SELECT * EXCLUDE (scd_id, _synced_at, _is_deleted, valid_to)
FROM customer_versions
WHERE valid_to IS NULL

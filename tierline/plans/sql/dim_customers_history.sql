SELECT scd_id AS customer_snapshot_key, * EXCLUDE (scd_id, _synced_at, _is_deleted)
FROM customer_versions

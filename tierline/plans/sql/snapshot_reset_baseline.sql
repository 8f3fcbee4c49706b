SELECT DISTINCT
    md5(customer_id || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
    *, updated_at AS valid_from, NULL::TIMESTAMP AS valid_to
FROM $current_source
WHERE updated_at IS NOT NULL

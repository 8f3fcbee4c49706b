SELECT
    extracted_at, max(_synced_at) AS last_synced_at,
    (epoch_us(extracted_at) - epoch_us(last_synced_at)) / 3600000000 AS age_hours,
    CASE WHEN age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END AS status
FROM customer_extracts
GROUP BY extracted_at

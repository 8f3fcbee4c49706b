SELECT
    customer_id,
    (row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, scd_id))::INT AS version_no,
    scd_id, risk_tier, valid_from, valid_to
FROM (SELECT DISTINCT * FROM customer_versions)
ORDER BY customer_id, version_no

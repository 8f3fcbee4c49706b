SELECT
    customer_id, scd_id AS customer_snapshot_key,
    full_name, email, city, risk_tier, member_since, valid_from, valid_to
FROM customer_versions
WHERE valid_from <= TIMESTAMP '2024-06-30 12:00:00'
    AND (valid_to > TIMESTAMP '2024-06-30 12:00:00') IS NOT FALSE
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, scd_id DESC) = 1

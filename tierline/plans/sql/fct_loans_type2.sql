SELECT
    l.* EXCLUDE (_synced_at), v.scd_id AS customer_snapshot_key,
    v.risk_tier AS risk_tier_at_origination, v.full_name, v.valid_from, v.valid_to
FROM raw_loans l
LEFT JOIN $version_days v
    ON v.customer_id = l.customer_id
    AND l.origination_date >= v.first_day AND l.origination_date < v.end_day

SELECT
    change_id, loan_id, l.customer_id, loan_type, principal_amount, origination_date, status,
    scd_id AS customer_snapshot_key, risk_tier AS risk_tier_at_origination
FROM loan_changes l
LEFT JOIN $version_days v
    ON v.customer_id = l.customer_id
    AND l.origination_date >= v.first_day AND l.origination_date < v.end_day
WHERE op != 'D'
QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY valid_from DESC, scd_id DESC) = 1

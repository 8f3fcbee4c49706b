-- Each loan once, with the version in force on its origination day and the customer's current tier.
SELECT
    l.*, v.scd_id, v.valid_from, v.valid_to, v.risk_tier AS origination_tier,
    c.risk_tier AS current_tier,
    coalesce(v.risk_tier, 'Deleted / Unresolved') AS origination_label,
    coalesce(c.risk_tier, 'Deleted / Unresolved') AS current_label
FROM raw_loans l
LEFT JOIN $version_days v
    ON v.customer_id = l.customer_id
    AND l.origination_date >= v.first_day AND l.origination_date < v.end_day
LEFT JOIN $current_versions c ON c.customer_id = l.customer_id
QUALIFY row_number() OVER (PARTITION BY l.loan_id ORDER BY v.valid_from DESC, v.scd_id DESC) = 1

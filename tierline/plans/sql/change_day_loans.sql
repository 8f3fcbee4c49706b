SELECT
    loan_id, l.customer_id, origination_date, principal_amount,
    eve.risk_tier AS tier_before, origination_tier AS tier_assigned, l.valid_from AS changed_at
FROM $loan_versions l
JOIN $version_days eve
    ON eve.customer_id = l.customer_id
    AND origination_date - 1 >= eve.first_day AND origination_date - 1 < eve.end_day
WHERE l.scd_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY eve.valid_from DESC, eve.scd_id DESC) = 1
    AND eve.risk_tier IS DISTINCT FROM origination_tier

SELECT
    loan_id, l.customer_id, principal_amount, origination_date, scd_id AS customer_snapshot_key,
    full_name, email, city, risk_tier, member_since
FROM $loan_versions l
LEFT JOIN (SELECT DISTINCT * FROM customer_versions) USING (scd_id)

SELECT loan_id, customer_id, customer_snapshot_key, risk_tier_at_origination, principal_amount
FROM $fct_loans_type2
ORDER BY loan_id, customer_snapshot_key
LIMIT 20

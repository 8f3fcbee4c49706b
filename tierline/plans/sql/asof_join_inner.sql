SELECT loan_id, principal_amount, risk_tier_at_origination AS risk_tier, valid_from, valid_to
FROM $fct_loans_type2
WHERE customer_snapshot_key IS NOT NULL

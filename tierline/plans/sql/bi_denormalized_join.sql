SELECT
    loan_id, customer_id, principal_amount, origination_date,
    origination_tier AS risk_tier_at_origination, full_name, email, city, member_since
FROM $loan_versions
LEFT JOIN $current_versions USING (customer_id)

SELECT
    loan_id, customer_id, principal_amount, origination_date,
    origination_tier AS old_tier, new_tier, update_id
FROM $loan_versions
JOIN tier_updates USING (customer_id)
WHERE updated_at >= valid_from AND (updated_at < valid_to) IS NOT FALSE
    AND updated_at::DATE <= origination_date
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC, update_id DESC) = 1
    AND new_tier IS DISTINCT FROM origination_tier

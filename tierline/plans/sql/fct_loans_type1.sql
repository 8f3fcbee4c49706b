SELECT l.* EXCLUDE (_synced_at), v.risk_tier AS risk_tier_current, v.full_name
FROM raw_loans l
LEFT JOIN (SELECT * FROM customer_versions WHERE valid_to IS NULL) v USING (customer_id)

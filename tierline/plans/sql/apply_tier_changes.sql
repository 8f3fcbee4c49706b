SELECT DISTINCT s.* REPLACE (
    if(u.update_id IS NULL, s.risk_tier, u.new_tier) AS risk_tier,
    if(u.update_id IS NULL, s.updated_at, u.updated_at) AS updated_at
)
FROM $current_source s
LEFT JOIN (
    SELECT * FROM tier_updates QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id)
) u ON u.customer_id = s.customer_id

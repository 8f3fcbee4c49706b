SELECT customer_id, full_name, email, city, risk_tier, member_since, changed_at AS updated_at
FROM customer_changes
QUALIFY op != 'D'
    AND row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1

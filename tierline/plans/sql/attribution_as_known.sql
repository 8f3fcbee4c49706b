SELECT
    b.change_id, b.loan_id, b.customer_id, b.changed_at AS booked_at,
    last(c.tier ORDER BY c.changed_at, c.change_id) FILTER (c._synced_at <= b.changed_at)
        AS tier_as_known,
    last(c.tier ORDER BY c.changed_at, c.change_id) AS tier_final,
    tier_as_known IS DISTINCT FROM tier_final AS differs
FROM loan_changes b
LEFT JOIN (SELECT *, if(op = 'D', NULL, risk_tier) AS tier FROM customer_changes) c
    ON c.customer_id = b.customer_id AND c.changed_at <= b.changed_at
WHERE b.op = 'I'
GROUP BY 1, 2, 3, 4

WITH ghosts AS (
    SELECT DISTINCT
        v.customer_id, if(s.customer_id IS NULL, 'hard_deleted', 'soft_deleted') AS ghost_kind
    FROM $current_versions v
    LEFT JOIN $current_source s ON s.customer_id = v.customer_id
    WHERE s.customer_id IS NULL OR s._is_deleted
)
SELECT
    customer_id, ghost_kind, count(loan_id) AS active_loans,
    coalesce(sum(principal_amount), 0)::DECIMAL(38, 2) AS active_principal
FROM ghosts
LEFT JOIN (SELECT * FROM raw_loans WHERE status = 'active') USING (customer_id)
GROUP BY ALL

-- Look each loan up at every instant at which it or any of its customers changed.
WITH loan_states AS (
    SELECT *
    FROM loan_changes
    QUALIFY row_number() OVER (PARTITION BY loan_id, changed_at ORDER BY change_id DESC) = 1
),
moments AS (
    SELECT loan_id, changed_at AS valid_from FROM loan_changes
    UNION
    SELECT loan_id, c.changed_at FROM loan_changes JOIN customer_changes c USING (customer_id)
),
states AS (
    SELECT
        m.loan_id, l.customer_id, l.status, if(c.op = 'D', NULL, c.risk_tier) AS tier, m.valid_from,
        if(l.op = 'D', NULL, [l.customer_id::VARCHAR, l.status, tier]) AS state
    FROM moments m
    ASOF JOIN loan_states l ON l.loan_id = m.loan_id AND m.valid_from >= l.changed_at
    ASOF LEFT JOIN $standing_customer_changes c
        ON c.customer_id = l.customer_id AND m.valid_from >= c.changed_at
),
turns AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY loan_id ORDER BY valid_from)
)
SELECT
    loan_id, customer_id, status, tier AS risk_tier, valid_from,
    lead(valid_from) OVER (PARTITION BY loan_id ORDER BY valid_from) AS valid_to
FROM turns
QUALIFY state IS NOT NULL

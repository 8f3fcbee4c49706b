WITH RECURSIVE states AS (SELECT unnest(['Standard', 'Premium', 'High-Risk', 'Exited']) AS state),
seen AS (
    SELECT from_tier AS state, if(to_tier IN (FROM states), to_tier, 'Exited') AS target
    FROM $quarter_moves
    WHERE from_tier != 'Exited'
),
rates AS (
    SELECT
        state, coalesce(target, state) AS next_state,
        count(*) / sum(count(*)) OVER (PARTITION BY state) AS rate
    FROM states LEFT JOIN seen USING (state)
    GROUP BY 1, 2
),
mix (quarters_ahead, state, customers) AS (
    SELECT 0, risk_tier, count(*)::DOUBLE
    FROM $month_end_versions
    WHERE day = DATE '2024-12-31' AND risk_tier != 'Exited'
    GROUP BY risk_tier
    UNION ALL
    SELECT quarters_ahead + 1, next_state, sum(customers * rate)
    FROM mix JOIN rates USING (state)
    WHERE quarters_ahead < 20
    GROUP BY 1, 2
)
SELECT quarters_ahead, state, coalesce(customers, 0) AS expected_customers
FROM (SELECT state, unnest(range(21))::INT AS quarters_ahead FROM states)
LEFT JOIN mix USING (quarters_ahead, state)

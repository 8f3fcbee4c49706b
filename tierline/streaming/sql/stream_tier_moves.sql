WITH states AS (
    SELECT DISTINCT *, if(op = 'D', NULL, coalesce(risk_tier, 'Unresolved')) AS to_tier
    FROM customer_changes
),
moves AS (
    SELECT
        *, lag(to_tier) OVER (PARTITION BY customer_id ORDER BY changed_at, change_id) AS from_tier
    FROM states
    QUALIFY from_tier != to_tier
)
SELECT
    changed_at::DATE AS move_date, from_tier, to_tier,
    count(*) AS move_count, count(DISTINCT customer_id) AS customer_count
FROM moves
GROUP BY ALL

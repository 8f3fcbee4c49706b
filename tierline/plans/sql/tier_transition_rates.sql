SELECT
    *, count(*) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY quarter_end, from_tier) AS rate
FROM $quarter_moves
GROUP BY quarter_end, from_tier, to_tier

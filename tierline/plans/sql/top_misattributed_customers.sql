SELECT
    origination_tier,
    (row_number() OVER (PARTITION BY origination_tier ORDER BY principal DESC, customer_id))::INT
        AS tier_rank,
    customer_id, current_tier, loan_count, principal
FROM (
    SELECT
        origination_tier, customer_id, current_tier, count(*) AS loan_count,
        coalesce(sum(principal_amount), 0)::DECIMAL(38, 2) AS principal
    FROM $loan_versions
    WHERE origination_tier IS NOT NULL AND origination_tier IS DISTINCT FROM current_tier
    GROUP BY ALL
)
QUALIFY tier_rank <= 100

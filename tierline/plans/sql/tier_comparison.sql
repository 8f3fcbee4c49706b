-- The report on the enclosing query's "type1" and "type2", with a tier and an amount per loan.
SELECT
    risk_tier,
    coalesce(sum(principal_amount) FILTER (side = 1), 0)::DECIMAL(38, 2) AS total_principal_type1,
    coalesce(sum(principal_amount) FILTER (side = 2), 0)::DECIMAL(38, 2) AS total_principal_type2,
    total_principal_type2 - total_principal_type1 AS misattribution_amount,
    count(*) FILTER (side = 1) AS loan_count_type1,
    count(*) FILTER (side = 2) AS loan_count_type2
FROM (
    SELECT 1 AS side, coalesce(tier, 'Deleted / Unresolved') AS risk_tier, principal_amount
    FROM type1
    UNION ALL
    SELECT 2, tier, principal_amount FROM type2 WHERE tier IS NOT NULL
)
GROUP BY risk_tier
ORDER BY risk_tier

SELECT
    coalesce(origination_tier, 'Unresolved') AS risk_tier,
    count(*) AS loan_count,
    count(*) FILTER (dangles) AS dangling_loans,
    count(DISTINCT scd_id) FILTER (dangles) AS dangling_keys,
    coalesce(sum(principal_amount) FILTER (dangles), 0)::DECIMAL(38, 2) AS dangling_principal
FROM (SELECT *, customer_id IN $erased_customers AS dangles FROM $loan_versions)
WHERE scd_id IS NOT NULL
GROUP BY ALL

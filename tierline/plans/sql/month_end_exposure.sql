WITH cutoffs AS (SELECT TIMESTAMP '2025-08-01' + to_months(n::INT) AS cutoff FROM range(6) t(n)),
loans AS (
    SELECT *
    FROM (
        SELECT * FROM loan_changes
        UNION ALL BY NAME
        SELECT *, 'I' AS op, '-infinity'::TIMESTAMP AS changed_at FROM raw_loans
    )
    JOIN cutoffs ON changed_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY cutoff, loan_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
customers AS (
    SELECT cutoff, customer_id, if(op = 'D', NULL, risk_tier) AS tier
    FROM customer_changes
    JOIN cutoffs ON changed_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY cutoff, customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT
    cutoff::DATE - 1 AS month_end, coalesce(tier, 'Deleted / Unresolved') AS risk_tier,
    count(*) AS loan_count, count(DISTINCT customer_id) AS borrower_count,
    coalesce(sum(principal_amount), 0)::DECIMAL(38, 2) AS principal
FROM loans
LEFT JOIN customers USING (cutoff, customer_id)
WHERE op != 'D' AND status = 'active'
GROUP BY ALL

-- Freshly built facts hold every loan unchanged, so a loan is either matched or repeated.
SELECT
    model, if(copies > 1, 'repeated', 'matched') AS outcome, count(*) AS loan_count,
    coalesce(sum(principal_amount), 0)::DECIMAL(38, 2) AS source_principal,
    coalesce(sum(principal_amount * copies), 0)::DECIMAL(38, 2) AS fact_principal
FROM raw_loans
JOIN (
    SELECT 'fct_loans_type1' AS model, loan_id, count(*) AS copies FROM $fct_loans_type1 GROUP BY 2
    UNION ALL
    SELECT 'fct_loans_type2', loan_id, count(*) FROM $fct_loans_type2 GROUP BY 2
) USING (loan_id)
GROUP BY 1, 2

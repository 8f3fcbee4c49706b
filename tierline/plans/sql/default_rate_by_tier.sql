SELECT
    basis, year(origination_date)::INT AS origination_year, risk_tier, count(*) AS loan_count,
    count(*) FILTER (status = 'defaulted') AS default_count,
    default_count / loan_count AS default_rate,
    coalesce(sum(principal_amount) FILTER (status = 'defaulted'), 0) AS defaulted_principal
FROM $loans_on_both_bases
GROUP BY 1, 2, 3

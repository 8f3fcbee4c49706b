SELECT
    detail_level, risk_tier,
    if(detail_level >= 2, date_trunc('quarter', origination_date)::DATE, NULL)
        AS origination_quarter,
    if(detail_level = 3, loan_type, NULL) AS loan_type,
    coalesce(sum(principal_amount) FILTER (basis = 'current'), 0) AS total_principal_type1,
    coalesce(sum(principal_amount) FILTER (basis = 'origination'), 0) AS total_principal_type2,
    total_principal_type2 - total_principal_type1 AS misattribution_amount
FROM (SELECT *, unnest([1, 2, 3]) AS detail_level FROM $loans_on_both_bases)
GROUP BY 1, 2, 3, 4

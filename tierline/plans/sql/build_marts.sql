SELECT
    'stg_loans' AS model, 'staging' AS layer, count(*) AS row_count,
    coalesce(sum(principal_amount), 0)::DECIMAL(38, 2) AS total_principal
FROM $stg_loans
UNION ALL
SELECT 'stg_customers', 'staging', count(*), NULL FROM $stg_customers
UNION ALL
SELECT 'dim_customers', 'marts', count(*), NULL FROM $dim_customers
UNION ALL
SELECT 'dim_customers_history', 'marts', count(*), NULL FROM $dim_customers_history
UNION ALL
SELECT 'fct_loans_type1', 'marts', count(*), coalesce(sum(principal_amount), 0)
FROM $fct_loans_type1
UNION ALL
SELECT 'fct_loans_type2', 'marts', count(*), coalesce(sum(principal_amount), 0)
FROM $fct_loans_type2
UNION ALL
SELECT 'report_misattribution', 'marts', count(*), NULL FROM $report_misattribution

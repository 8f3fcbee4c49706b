WITH held(table_name, customer_id, full_name, email, city) AS (
    SELECT 'customer_extracts', customer_id, full_name, email, city FROM customer_extracts
    UNION ALL SELECT 'customer_changes', customer_id, full_name, email, city FROM customer_changes
    UNION ALL SELECT 'customer_versions', customer_id, full_name, email, city FROM customer_versions
    UNION ALL SELECT 'dim_customers', customer_id, full_name, email, city FROM $dim_customers
    UNION ALL SELECT 'dim_customers_history', customer_id, full_name, email, city
    FROM $dim_customers_history
    UNION ALL SELECT 'fct_loans_type1', customer_id, full_name, NULL, NULL FROM $fct_loans_type1
    UNION ALL SELECT 'fct_loans_type2', customer_id, full_name, NULL, NULL FROM $fct_loans_type2
)
SELECT
    customer_id, table_name,
    count(*) AS rows_before,
    count(*) FILTER (table_name NOT IN ('customer_extracts', 'customer_changes')) AS rows_after,
    count(full_name) + count(email) + count(city) AS values_removed
FROM held SEMI JOIN $erased_customers USING (customer_id)
GROUP BY ALL

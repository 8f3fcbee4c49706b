-- Every tested value as text, then each declared test over the counts of its column's values.
WITH cells AS (
    SELECT 'dim_customers' AS model, unnest(['customer_id', 'risk_tier']) AS column_name,
        unnest([customer_id::VARCHAR, risk_tier]) AS cell
    FROM $dim_customers
    UNION ALL
    SELECT 'dim_customers_history', unnest(['customer_snapshot_key', 'customer_id', 'risk_tier']),
        unnest([customer_snapshot_key, customer_id::VARCHAR, risk_tier])
    FROM $dim_customers_history
    UNION ALL
    SELECT 'fct_loans_type1', unnest(['loan_id', 'customer_id', 'risk_tier_current']),
        unnest([loan_id::VARCHAR, customer_id::VARCHAR, risk_tier_current])
    FROM $fct_loans_type1
    UNION ALL
    SELECT 'fct_loans_type2', unnest(['loan_id', 'customer_id', 'risk_tier_at_origination']),
        unnest([loan_id::VARCHAR, customer_id::VARCHAR, risk_tier_at_origination])
    FROM $fct_loans_type2
    UNION ALL
    SELECT 'report_misattribution', 'risk_tier', risk_tier FROM $report_misattribution
),
declared AS (
    SELECT model, column_name, unnest(test_names) AS test_name
    FROM (
        VALUES
        ('dim_customers', 'customer_id', ['unique', 'not_null']),
        ('dim_customers', 'risk_tier', ['not_null', 'accepted_values']),
        ('dim_customers_history', 'customer_snapshot_key', ['unique', 'not_null']),
        ('dim_customers_history', 'customer_id', ['not_null']),
        ('dim_customers_history', 'risk_tier', ['not_null', 'accepted_values']),
        ('fct_loans_type1', 'loan_id', ['unique', 'not_null']),
        ('fct_loans_type1', 'customer_id', ['not_null']),
        ('fct_loans_type1', 'risk_tier_current', ['accepted_values']),
        ('fct_loans_type2', 'loan_id', ['unique', 'not_null']),
        ('fct_loans_type2', 'customer_id', ['not_null']),
        ('fct_loans_type2', 'risk_tier_at_origination', ['accepted_values']),
        ('report_misattribution', 'risk_tier', ['unique', 'accepted_values'])
    ) t(model, column_name, test_names)
)
SELECT
    model, column_name, test_name,
    coalesce(sum(
        CASE
            WHEN test_name = 'not_null' AND cell IS NULL THEN n
            WHEN test_name = 'unique' AND cell IS NOT NULL AND n > 1 THEN 1
            WHEN model = 'report_misattribution' AND cell = 'Deleted / Unresolved' THEN 0
            WHEN test_name = 'accepted_values' AND cell NOT IN ('Standard', 'Premium', 'High-Risk')
                THEN n
        END
    ), 0)::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM declared
LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (model, column_name)
GROUP BY model, column_name, test_name

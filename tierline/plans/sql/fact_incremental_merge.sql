WITH final_loans AS (
    SELECT *
    FROM (SELECT * FROM raw_loans UNION ALL BY NAME SELECT * FROM loan_changes)
    QUALIFY op IS DISTINCT FROM 'D' AND row_number() OVER (
        PARTITION BY loan_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT
    loan_id, customer_id, loan_type, principal_amount, origination_date, status,
    scd_id AS customer_snapshot_key, origination_tier AS risk_tier_at_origination
FROM (WITH raw_loans AS (SELECT * FROM final_loans) SELECT * FROM $loan_versions)

WITH merged AS MATERIALIZED (SELECT * FROM $snapshot_merge_run)
SELECT
    loan_id, was.customer_id, was.principal_amount, was.origination_date,
    was.scd_id AS old_key, was.origination_tier AS old_tier,
    will.scd_id AS new_key, will.origination_tier AS new_tier
FROM $loan_versions was
JOIN (WITH customer_versions AS (SELECT * FROM merged) SELECT * FROM $loan_versions) will
    USING (loan_id)
WHERE was.scd_id IS DISTINCT FROM will.scd_id

WITH states AS (
    SELECT DISTINCT
        *,
        [full_name, email, city, risk_tier, member_since::VARCHAR, _is_deleted::VARCHAR] AS content
    FROM customer_extracts
),
runs AS (SELECT * FROM $run_pairs)
SELECT
    this_run AS extracted_at, customer_id,
    CASE
        WHEN a.content IS NULL THEN 'added'
        WHEN b.content IS NULL THEN 'removed'
        WHEN a.content IS DISTINCT FROM b.content
            THEN if(b.updated_at > a.updated_at, 'updated', 'silent')
        WHEN b.updated_at > a.updated_at THEN 'touched'
    END AS change_kind,
    a.risk_tier AS old_tier, b.risk_tier AS new_tier
FROM (SELECT * FROM states JOIN runs ON extracted_at = previous_run) a
FULL JOIN (SELECT * FROM states JOIN runs ON extracted_at = this_run) b
    USING (this_run, customer_id)
WHERE change_kind IS NOT NULL

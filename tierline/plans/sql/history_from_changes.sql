WITH states AS (
    SELECT
        *, if(op = 'D', NULL, [full_name, email, city, risk_tier, member_since::VARCHAR]) AS state
    FROM $standing_customer_changes
),
turns AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at)
)
SELECT
    md5(customer_id || '|' || strftime(changed_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
    customer_id, full_name, email, city, risk_tier, member_since, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to
FROM turns
QUALIFY op != 'D'

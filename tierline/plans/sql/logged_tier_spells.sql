-- Each unbroken stay of a customer in one tier, according to the change log.
WITH turns AS (
    SELECT *
    FROM (SELECT *, if(op = 'D', NULL, [risk_tier]) AS state FROM $standing_customer_changes)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at)
)
SELECT
    customer_id, risk_tier, changed_at AS started_at,
    lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS ended_at
FROM turns
QUALIFY op != 'D'

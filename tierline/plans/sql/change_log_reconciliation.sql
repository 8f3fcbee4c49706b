WITH runs AS (SELECT extracted_at, max(_synced_at) AS synced_at FROM customer_extracts GROUP BY ALL),
changes AS (
    SELECT *, if(op = 'D', NULL, to_json([full_name, email, city, risk_tier, member_since::VARCHAR]))
        AS state
    FROM customer_changes
),
known AS (
    SELECT extracted_at, customer_id, state AS known, changed_at > synced_at AS is_ahead
    FROM runs JOIN changes ON _synced_at <= extracted_at
    QUALIFY row_number() OVER (
        PARTITION BY extracted_at, customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
settled AS (
    SELECT extracted_at, customer_id, state AS settled
    FROM runs JOIN changes ON changed_at <= synced_at
    QUALIFY row_number() OVER (
        PARTITION BY extracted_at, customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
extracts AS (
    SELECT DISTINCT extracted_at, customer_id,
        to_json([full_name, email, city, risk_tier, member_since::VARCHAR]) AS extracted
    FROM customer_extracts
)
SELECT
    extracted_at, customer_id,
    CASE
        WHEN known.known IS NULL THEN 'extract_only'
        WHEN extracted IS NULL THEN 'log_only'
        ELSE 'differs'
    END AS mismatch,
    CASE
        WHEN settled.settled IS DISTINCT FROM extracted THEN 'unexplained'
        WHEN is_ahead THEN 'stale_extract'
        ELSE 'late_change'
    END AS cause
FROM known
FULL JOIN extracts USING (extracted_at, customer_id)
LEFT JOIN settled USING (extracted_at, customer_id)
WHERE known.known IS DISTINCT FROM extracted

-- A version runs from one turn to the next: a run in which presence or tier differs from before.
WITH turns AS (
    SELECT customer_id, extracted_at, s.customer_id IS NOT NULL AS present, s AS seen
    FROM (SELECT DISTINCT customer_id FROM customer_extracts)
    JOIN (SELECT DISTINCT extracted_at FROM customer_extracts) ON TRUE
    LEFT JOIN (SELECT DISTINCT * FROM customer_extracts) s USING (customer_id, extracted_at)
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY extracted_at)
    QUALIFY s.customer_id IS DISTINCT FROM lag(s.customer_id) OVER in_order
        OR s.risk_tier IS DISTINCT FROM lag(s.risk_tier) OVER in_order
)
SELECT
    customer_id, seen.full_name, seen.email, seen.city, seen.risk_tier, seen.member_since,
    extracted_at AS valid_from,
    lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
FROM turns
QUALIFY present

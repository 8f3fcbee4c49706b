-- Without deletes, a row opens a version exactly if its stamp beats all earlier ones.
WITH openers AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM customer_extracts WHERE updated_at IS NOT NULL)
    QUALIFY (updated_at > max(updated_at) OVER (
        PARTITION BY customer_id ORDER BY extracted_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT FALSE
),
versions AS (
    SELECT
        customer_id, risk_tier, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
    FROM openers
)
SELECT
    *, valid_to IS NULL AND customer_id NOT IN (SELECT customer_id FROM $current_source) AS is_ghost
FROM versions

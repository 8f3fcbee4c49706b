WITH source AS (SELECT DISTINCT * FROM $current_source),
openers AS (
    SELECT customer_id, risk_tier, updated_at FROM source WHERE updated_at IS NOT NULL
    UNION ALL
    SELECT customer_id, changed.risk_tier, changed.updated_at
    FROM $apply_tier_changes changed
    JOIN source USING (customer_id)
    WHERE changed.updated_at > coalesce(source.updated_at, '-infinity'::TIMESTAMP)
)
SELECT
    customer_id, risk_tier, updated_at AS valid_from,
    coalesce(
        lead(updated_at) OVER (PARTITION BY customer_id ORDER BY updated_at),
        if(customer_id IN (SELECT customer_id FROM deletion_requests), TIMESTAMP '2026-01-02', NULL)
    ) AS valid_to
FROM openers

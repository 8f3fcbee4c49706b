WITH v AS (
    SELECT DISTINCT *, [full_name, email, city, risk_tier, member_since::VARCHAR] AS texts
    FROM customer_versions
),
paired AS (
    SELECT *, lag(texts) OVER (PARTITION BY customer_id ORDER BY valid_from, scd_id) AS old_texts
    FROM v
    QUALIFY old_texts IS NOT NULL
)
SELECT *
FROM (
    SELECT
        scd_id, customer_id, valid_from AS changed_at,
        unnest(['full_name', 'email', 'city', 'risk_tier', 'member_since']) AS attribute_name,
        unnest(old_texts) AS old_value, unnest(texts) AS new_value
    FROM paired
)
WHERE old_value IS DISTINCT FROM new_value

-- A spell starts at each valid_from that no earlier version of the same tier reaches.
WITH v AS (
    SELECT DISTINCT *, coalesce(valid_to, 'infinity'::TIMESTAMP) AS ends
    FROM customer_versions
    WHERE ends > valid_from
),
starts AS (
    SELECT DISTINCT customer_id, risk_tier, valid_from
    FROM v
    WHERE NOT EXISTS (
        FROM v earlier
        WHERE earlier.customer_id = v.customer_id
            AND earlier.risk_tier IS NOT DISTINCT FROM v.risk_tier
            AND earlier.valid_from < v.valid_from AND earlier.ends >= v.valid_from
    )
),
placed AS (
    SELECT v.scd_id, v.customer_id, v.risk_tier, v.ends, max(s.valid_from) AS spell_from
    FROM v
    JOIN starts s
        ON s.customer_id = v.customer_id AND s.risk_tier IS NOT DISTINCT FROM v.risk_tier
        AND s.valid_from <= v.valid_from
    GROUP BY ALL
)
SELECT
    customer_id, risk_tier, spell_from, nullif(max(ends), 'infinity'::TIMESTAMP) AS spell_to,
    count(*) AS version_count
FROM placed
GROUP BY ALL

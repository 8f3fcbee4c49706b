WITH v AS (SELECT DISTINCT * FROM customer_versions),
starts AS (
    SELECT scd_id, customer_id, risk_tier, valid_from, valid_to, NULL::BIGINT AS update_id FROM v
    UNION ALL
    SELECT v.scd_id, customer_id, u.new_tier, u.updated_at, v.valid_to, u.update_id
    FROM v JOIN tier_updates u USING (customer_id)
    WHERE u.updated_at >= v.valid_from AND (u.updated_at < v.valid_to) IS NOT FALSE
)
SELECT
    scd_id AS source_scd_id, customer_id, risk_tier, valid_from,
    coalesce(lead(valid_from) OVER (PARTITION BY scd_id ORDER BY valid_from), valid_to) AS valid_to,
    update_id
FROM (SELECT DISTINCT ON (scd_id, valid_from) * FROM starts ORDER BY update_id DESC NULLS LAST)

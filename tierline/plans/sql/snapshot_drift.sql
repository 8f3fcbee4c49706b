SELECT DISTINCT *
FROM (
    SELECT
        customer_id, scd_id,
        unnest(['full_name', 'email', 'city', 'risk_tier', 'member_since']) AS attribute_name,
        unnest([v.full_name, v.email, v.city, v.risk_tier, v.member_since::TEXT]) AS stored_value,
        unnest([s.full_name, s.email, s.city, s.risk_tier, s.member_since::TEXT]) AS source_value
    FROM $current_versions v
    JOIN $current_source s USING (customer_id)
    WHERE (s.updated_at > v.valid_from) IS NOT TRUE
)
WHERE stored_value IS DISTINCT FROM source_value

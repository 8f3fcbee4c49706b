WITH parsed AS (
    SELECT line_id, if(json_valid(raw_line), raw_line, NULL)::JSON AS j FROM customer_lines
),
typed AS (
    SELECT
        line_id, j,
        TRY_CAST(j ->> 'customer_id' AS BIGINT) AS customer_id,
        j ->> 'full_name' AS full_name,
        j ->> 'email' AS email,
        j ->> 'city' AS city,
        j ->> 'risk_tier' AS risk_tier,
        TRY_CAST(j ->> 'member_since' AS DATE) AS member_since,
        TRY_CAST(j ->> 'updated_at' AS TIMESTAMP) AS updated_at,
        TRY_CAST(j ->> '_synced_at' AS TIMESTAMP) AS _synced_at,
        TRY_CAST(j ->> '_is_deleted' AS BOOLEAN) AS _is_deleted
    FROM parsed
)
SELECT * EXCLUDE (line_id, j)
FROM typed
WHERE len(json_keys(j)) = list_unique(json_keys(j))
    AND json_type(j, 'customer_id') IN ('BIGINT', 'UBIGINT') AND customer_id IS NOT NULL
    AND (full_name IS NULL OR json_type(j, 'full_name') = 'VARCHAR')
    AND (email IS NULL OR json_type(j, 'email') = 'VARCHAR')
    AND (city IS NULL OR json_type(j, 'city') = 'VARCHAR')
    AND (risk_tier IS NULL OR json_type(j, 'risk_tier') = 'VARCHAR')
    AND coalesce(json_type(j, '_is_deleted'), 'NULL') IN ('BOOLEAN', 'NULL')
    AND (j ->> 'member_since') IS NOT DISTINCT FROM rpad(member_since::VARCHAR, 10, ' ')
    AND (j ->> 'updated_at') IS NOT DISTINCT FROM rpad(updated_at::VARCHAR, 19, ' ')
    AND (j ->> '_synced_at') IS NOT DISTINCT FROM rpad(_synced_at::VARCHAR, 19, ' ')
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_id DESC) = 1

WITH source AS (SELECT DISTINCT * FROM $current_source),
kept AS (
    SELECT DISTINCT v.* REPLACE (
        CASE
            WHEN v.valid_to IS NOT NULL THEN v.valid_to
            WHEN s.customer_id IS NULL THEN (SELECT max(extracted_at) FROM customer_extracts)
            WHEN s.updated_at > v.valid_from THEN s.updated_at
        END AS valid_to
    )
    FROM customer_versions v
    LEFT JOIN source s ON s.customer_id = v.customer_id
),
opened AS (
    SELECT
        *,
        greatest(updated_at, (SELECT max(valid_to) FROM kept WHERE customer_id = s.customer_id))
            AS valid_from
    FROM source s
    WHERE updated_at IS NOT NULL
        AND customer_id NOT IN (SELECT customer_id FROM kept WHERE valid_to IS NULL)
)
SELECT * FROM kept
UNION ALL BY NAME
SELECT *, md5(customer_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id
FROM opened

WITH survivors AS (
    SELECT DISTINCT ON (customer_id, valid_from) *
    FROM customer_versions
    WHERE valid_to IS NULL OR valid_to > valid_from
    ORDER BY scd_id DESC
),
ended AS (
    SELECT
        *,
        least(valid_to, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from))
            AS ends
    FROM survivors
)
SELECT * EXCLUDE (valid_to, ends), ends AS valid_to, ends IS DISTINCT FROM valid_to AS was_trimmed
FROM ended

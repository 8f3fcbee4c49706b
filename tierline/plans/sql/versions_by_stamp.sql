-- The history that one run per extract builds from the enclosing query's "source".
-- opened_by is the run that opened a version, and deleted_by the one that found its customer gone.
WITH RECURSIVE runs AS (
    SELECT extracted_at, row_number() OVER (ORDER BY extracted_at) AS run
    FROM (SELECT DISTINCT extracted_at FROM customer_extracts)
),
states (customer_id, run, opened_by, valid_from, deleted_by) AS (
    SELECT DISTINCT customer_id, 0::BIGINT, NULL::TIMESTAMP, NULL::TIMESTAMP, NULL::TIMESTAMP
    FROM source
    UNION ALL
    SELECT
        customer_id,
        run + 1,
        if(opens, extracted_at, opened_by),
        if(opens, greatest(updated_at, deleted_by), valid_from),
        if(opens, NULL, coalesce(deleted_by, if(is_gone, extracted_at, NULL)))
    FROM (
        SELECT
            p.*, r.extracted_at, s.updated_at,
            p.valid_from IS NOT NULL AND s.customer_id IS NULL AS is_gone,
            s.updated_at IS NOT NULL
            AND (p.valid_from IS NULL OR p.deleted_by IS NOT NULL OR s.updated_at > p.valid_from)
                AS opens
        FROM states p
        JOIN runs r ON r.run = p.run + 1
        LEFT JOIN source s ON s.customer_id = p.customer_id AND s.extracted_at = r.extracted_at
    )
),
versions AS (
    SELECT customer_id, opened_by, valid_from, max(deleted_by) AS deleted_by
    FROM states
    GROUP BY ALL
)
SELECT
    s.* EXCLUDE (extracted_at), v.valid_from,
    coalesce(v.deleted_by, lead(v.valid_from) OVER in_order) AS valid_to,
    v.opened_by, v.deleted_by,
    CASE
        WHEN row_number() OVER in_order = 1 THEN 'new'
        WHEN lag(v.deleted_by) OVER in_order IS NOT NULL THEN 'returned'
        ELSE 'changed'
    END AS cause
FROM versions v
JOIN source s ON s.customer_id = v.customer_id AND s.extracted_at = v.opened_by
WINDOW in_order AS (PARTITION BY v.customer_id ORDER BY v.opened_by)

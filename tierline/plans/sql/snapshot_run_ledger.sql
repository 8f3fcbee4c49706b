WITH source AS (SELECT DISTINCT * FROM customer_extracts),
history AS MATERIALIZED (SELECT * FROM $versions_by_stamp),
happenings AS (
    SELECT opened_by AS extracted_at, cause FROM history
    UNION ALL
    SELECT deleted_by, 'deleted' FROM history
),
counts AS (
    SELECT
        extracted_at,
        count(*) FILTER (cause = 'new') AS new_count,
        count(*) FILTER (cause = 'returned') AS returned_count,
        count(*) FILTER (cause = 'changed') AS changed_count,
        count(*) FILTER (cause = 'deleted') AS deleted_count
    FROM (SELECT DISTINCT extracted_at FROM source)
    LEFT JOIN happenings USING (extracted_at)
    GROUP BY extracted_at
)
SELECT
    *,
    (sum(new_count + returned_count - deleted_count) OVER so_far)::BIGINT AS open_versions,
    (sum(new_count + returned_count + changed_count) OVER so_far)::BIGINT AS total_versions
FROM counts
WINDOW so_far AS (ORDER BY extracted_at)

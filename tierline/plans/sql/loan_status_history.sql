WITH states AS (
    SELECT loan_id, status, changed_at, if(op = 'D', NULL, [status]) AS state
    FROM (
        SELECT * FROM loan_changes
        UNION ALL BY NAME
        SELECT *, _synced_at AS changed_at FROM raw_loans
    )
    QUALIFY row_number() OVER (
        PARTITION BY loan_id, changed_at ORDER BY change_id DESC NULLS LAST
    ) = 1
),
turns AS (
    SELECT *
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY loan_id ORDER BY changed_at)
)
SELECT
    loan_id, status, changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY loan_id ORDER BY changed_at) AS valid_to
FROM turns
QUALIFY state IS NOT NULL

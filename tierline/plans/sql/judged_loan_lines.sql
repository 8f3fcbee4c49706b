-- Each loan line with its seven trimmed fields, and the reason if it is refused.
SELECT
    *,
    CASE
        WHEN len(f) IS DISTINCT FROM 7 THEN 'field_count'
        WHEN f[1] IS NULL OR NOT regexp_full_match(f[1], '\d{1,18}') THEN 'loan_id'
        WHEN NOT regexp_full_match(f[2], '\d{1,18}') THEN 'customer_id'
        WHEN NOT regexp_full_match(f[4], '-?\d{1,12}(\.\d\d?)?') THEN 'principal_amount'
        WHEN f[5] IS DISTINCT FROM TRY_CAST(f[5] AS DATE)::VARCHAR OR length(f[5]) != 10
            THEN 'origination_date'
        WHEN f[7] IS DISTINCT FROM TRY_CAST(f[7] AS TIMESTAMP)::VARCHAR OR length(f[7]) != 19
            THEN '_synced_at'
    END AS reason
FROM (
    SELECT *, [nullif(trim(x, ' ' || chr(13)), '') FOR x IN string_split(raw_line, ',')] AS f
    FROM loan_lines
)

SELECT
    f[1]::BIGINT AS loan_id, f[2]::BIGINT AS customer_id, f[3] AS loan_type,
    f[4]::DECIMAL(14, 2) AS principal_amount, f[5]::DATE AS origination_date, f[6] AS status,
    f[7]::TIMESTAMP AS _synced_at
FROM $judged_loan_lines
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY f[1]::BIGINT ORDER BY line_id DESC) = 1

SELECT
    loan_id, origination_label AS origination_tier, current_label AS current_tier, principal_amount,
    count(*) OVER stratum / least(count(*) OVER stratum, 50) AS sample_weight
FROM $loan_versions
WINDOW stratum AS (PARTITION BY origination_label, current_label)
QUALIFY row_number() OVER (stratum ORDER BY md5(loan_id::VARCHAR), loan_id) <= 50

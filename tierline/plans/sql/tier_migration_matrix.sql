SELECT
    origination_label AS origination_tier, current_label AS current_tier, count(*) AS loan_count,
    coalesce(sum(principal_amount), 0)::DECIMAL(38, 2) AS principal,
    count(*) / sum(count(*)) OVER (PARTITION BY origination_label) AS loan_share
FROM $loan_versions
GROUP BY origination_label, current_label

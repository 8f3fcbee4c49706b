-- Each loan twice: under its origination tier and under its current tier.
SELECT
    *, unnest(['origination', 'current']) AS basis,
    unnest([origination_label, current_label]) AS risk_tier
FROM $loan_versions

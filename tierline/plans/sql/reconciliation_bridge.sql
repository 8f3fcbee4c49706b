WITH loans AS (
    SELECT
        origination_tier AS was, current_tier AS now, coalesce(principal_amount, 0) AS amount,
        unnest(list_distinct([origination_tier, current_tier])) AS risk_tier
    FROM $loan_versions
)
SELECT
    risk_tier,
    sum(if(now = risk_tier, amount, 0)) AS type1_principal,
    sum(if(now = risk_tier AND was != now, amount, 0)) AS moved_in,
    sum(if(was IS NULL, amount, 0)) AS no_origination_tier,
    sum(if(was = risk_tier AND was != now, amount, 0)) AS moved_out,
    sum(if(now IS NULL, amount, 0)) AS no_current_tier,
    sum(if(was = risk_tier, amount, 0)) AS type2_principal
FROM loans
GROUP BY risk_tier

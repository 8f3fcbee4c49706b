WITH type1 AS (SELECT risk_tier_current AS tier, principal_amount FROM $fct_loans_type1),
type2 AS (SELECT risk_tier_at_origination AS tier, principal_amount FROM $fct_loans_type2)
SELECT * FROM $tier_comparison

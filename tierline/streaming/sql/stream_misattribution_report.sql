WITH loans AS (
    SELECT *
    FROM loan_changes
    QUALIFY op != 'D'
        AND row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) = 1
),
type1 AS (
    SELECT risk_tier AS tier, principal_amount
    FROM loans LEFT JOIN $stream_current_customers USING (customer_id)
),
type2 AS (
    SELECT if(c.op = 'D', NULL, c.risk_tier) AS tier, principal_amount
    FROM loans
    JOIN customer_changes c USING (customer_id)
    WHERE c.changed_at::DATE <= origination_date
    QUALIFY row_number() OVER (
        PARTITION BY loan_id ORDER BY c.changed_at DESC, c.change_id DESC
    ) = 1
)
SELECT * FROM $tier_comparison

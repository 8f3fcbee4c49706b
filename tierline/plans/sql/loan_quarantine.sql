SELECT * EXCLUDE (_synced_at)
FROM (
    SELECT
        *,
        unnest([
            if(customer_id IS NULL, 'missing_customer', NULL),
            if(
                customer_id IS NOT NULL
                AND customer_id NOT IN (SELECT customer_id FROM customer_versions),
                'unknown_customer', NULL
            ),
            if(origination_date IS NULL, 'missing_date', NULL),
            if(coalesce(principal_amount, 0) <= 0, 'bad_principal', NULL),
            if(loan_type NOT IN ('Personal', 'SMB', 'Home', 'Auto'), 'bad_loan_type', NULL),
            if(status NOT IN ('active', 'closed', 'defaulted'), 'bad_status', NULL)
        ]) AS rule_name
    FROM raw_loans
)
WHERE rule_name IS NOT NULL

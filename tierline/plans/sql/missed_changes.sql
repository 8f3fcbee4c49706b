SELECT
    s.*, count(loan_id) AS loan_count,
    coalesce(sum(principal_amount), 0)::DECIMAL(38, 2) AS principal
FROM $logged_tier_spells s
JOIN $run_pairs ON previous_run < started_at AND this_run >= ended_at
LEFT JOIN raw_loans l
    ON l.customer_id = s.customer_id
    AND origination_date >= started_at::DATE AND origination_date < ended_at::DATE
GROUP BY ALL

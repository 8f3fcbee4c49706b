SELECT customer_id, count(*) AS loan_estimate, (sum(count(*)) OVER ())::BIGINT AS total_loans
FROM raw_loans
WHERE customer_id IS NOT NULL
GROUP BY customer_id
QUALIFY loan_estimate * 1000 > total_loans

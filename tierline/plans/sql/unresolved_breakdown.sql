SELECT
    CASE
        WHEN origination_tier IS NOT NULL THEN 'resolved'
        WHEN scd_id IS NOT NULL THEN 'null_tier'
        WHEN customer_id IS NULL THEN 'no_customer_id'
        WHEN origination_date IS NULL THEN 'no_date'
        WHEN first_day IS NULL THEN 'no_history'
        WHEN origination_date < first_day THEN 'before_first_version'
        WHEN origination_date >= end_day THEN 'after_close'
        ELSE 'in_gap'
    END AS reason,
    count(*) AS loan_count,
    coalesce(sum(principal_amount), 0)::DECIMAL(38, 2) AS principal
FROM $loan_versions
LEFT JOIN (
    SELECT customer_id, min(first_day) AS first_day, max(end_day) AS end_day
    FROM $version_days
    GROUP BY customer_id
) USING (customer_id)
GROUP BY ALL

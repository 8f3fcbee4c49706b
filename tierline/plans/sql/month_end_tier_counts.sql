WITH members AS (
    SELECT day AS month_end, customer_id, coalesce(risk_tier, 'Unresolved') AS risk_tier
    FROM $month_end_versions
)
SELECT
    month_end, risk_tier, count(this.customer_id) AS customer_count,
    count(*) FILTER (earlier.customer_id IS NULL) AS entered_count,
    count(*) FILTER (this.customer_id IS NULL) AS left_count
FROM members this
FULL JOIN (SELECT * REPLACE (last_day(month_end + 1) AS month_end) FROM members) earlier
    USING (month_end, customer_id, risk_tier)
WHERE year(month_end) IN (2023, 2024)
GROUP BY 1, 2

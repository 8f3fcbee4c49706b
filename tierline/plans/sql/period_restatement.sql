WITH reports AS (
    SELECT n, last_day(DATE '2023-03-01' + to_months(3 * n::INT)) AS report_date FROM range(8) t(n)
),
figures AS (
    SELECT
        n, date_trunc('quarter', origination_date)::DATE AS origination_quarter,
        coalesce(risk_tier, 'Deleted / Unresolved') AS risk_tier, sum(principal_amount) AS amount
    FROM raw_loans l
    JOIN reports ON origination_date <= report_date
    LEFT JOIN $month_end_versions v ON v.customer_id = l.customer_id AND v.day = report_date
    GROUP BY 1, 2, 3
)
SELECT
    report_date, origination_quarter, risk_tier, coalesce(this.amount, 0) AS principal,
    if(
        n = 0 OR origination_quarter = date_trunc('quarter', report_date),
        NULL, coalesce(this.amount, 0) - coalesce(earlier.amount, 0)
    ) AS restated_by
FROM figures this
FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM figures) earlier
    USING (n, origination_quarter, risk_tier)
JOIN reports USING (n)

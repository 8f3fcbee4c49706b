-- The tier of the version in force at each month end from December 2022 to December 2024.
SELECT m.day, v.customer_id, v.risk_tier
FROM (SELECT last_day(DATE '2022-12-01' + to_months(n::INT)) AS day FROM range(25) t(n)) m
JOIN $version_days v ON m.day >= v.first_day AND m.day < v.end_day
QUALIFY row_number() OVER (
    PARTITION BY m.day, v.customer_id ORDER BY v.valid_from DESC, v.scd_id DESC
) = 1

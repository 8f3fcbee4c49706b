WITH by_city AS (SELECT * REPLACE (city AS risk_tier) FROM customer_versions)
SELECT risk_tier AS city, * EXCLUDE (risk_tier)
FROM (WITH customer_versions AS (SELECT * FROM by_city) SELECT * FROM $report_misattribution)

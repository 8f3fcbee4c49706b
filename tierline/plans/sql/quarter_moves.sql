-- Each customer with a version on a quarter's eve, and their tier then and at the quarter's end.
WITH members AS (SELECT * FROM $month_end_versions WHERE month(day) % 3 = 0)
SELECT
    last_day(eve.day + 80) AS quarter_end,
    coalesce(eve.risk_tier, 'Unresolved') AS from_tier,
    if(later.day IS NULL, 'Exited', coalesce(later.risk_tier, 'Unresolved')) AS to_tier
FROM members eve
LEFT JOIN members later
    ON later.customer_id = eve.customer_id AND later.day = last_day(eve.day + 80)
WHERE eve.day < DATE '2024-12-31'

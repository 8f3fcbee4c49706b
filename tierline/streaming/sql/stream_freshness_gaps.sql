WITH arrivals AS (
    SELECT
        lag(_synced_at) OVER (ORDER BY _synced_at) AS last_synced_at, _synced_at AS resumed_at,
        count(DISTINCT change_id) AS backlog_changes
    FROM customer_changes
    GROUP BY _synced_at
)
SELECT
    last_synced_at, resumed_at,
    (epoch_us(resumed_at) - epoch_us(last_synced_at)) / 3600000000 AS gap_hours,
    if(gap_hours > 48, 'error', 'warn') AS status, backlog_changes
FROM arrivals
WHERE gap_hours > 24

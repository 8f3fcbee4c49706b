SELECT
    every_hours, coalesce(risk_tier, 'Unresolved') AS risk_tier, count(*) AS ended_spells,
    count(*) FILTER (
        started_at > time_bucket(
            to_hours(every_hours), ended_at - INTERVAL 1 MICROSECOND, TIMESTAMP '1970-01-01'
        )
    ) AS missed_spells,
    missed_spells / ended_spells AS missed_share
FROM (SELECT *, unnest([1, 6, 24, 168, 720]) AS every_hours FROM $logged_tier_spells)
WHERE ended_at IS NOT NULL
GROUP BY 1, 2

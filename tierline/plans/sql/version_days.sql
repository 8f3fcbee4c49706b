-- The stored versions with the days they cover: from first_day up to, but not including, end_day.
SELECT *, valid_from::DATE AS first_day, coalesce(valid_to::DATE, 'infinity'::DATE) AS end_day
FROM customer_versions

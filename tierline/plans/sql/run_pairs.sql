-- Each run after the first, with the one before it.
SELECT extracted_at AS this_run, lag(extracted_at) OVER (ORDER BY extracted_at) AS previous_run
FROM (SELECT DISTINCT extracted_at FROM customer_extracts)
QUALIFY previous_run IS NOT NULL

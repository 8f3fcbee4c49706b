-- The open version in force for each customer who has one.
SELECT *
FROM customer_versions
WHERE valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, scd_id DESC) = 1

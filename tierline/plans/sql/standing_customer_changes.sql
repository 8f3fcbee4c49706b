-- The customer changes that count: the last of each customer and instant.
SELECT *
FROM customer_changes
QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY change_id DESC) = 1

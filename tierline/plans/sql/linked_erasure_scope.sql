-- Everything that each requesting customer reaches, one link at a time.
WITH RECURSIVE emails AS (
    SELECT DISTINCT
        customer_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS address
    FROM customer_versions
    WHERE address != ''
),
reached (requester, customer_id) AS (
    SELECT customer_id, customer_id
    FROM $erased_customers SEMI JOIN customer_versions USING (customer_id)
    UNION
    SELECT r.requester, other.customer_id
    FROM reached r
    JOIN emails own ON own.customer_id = r.customer_id
    JOIN emails other ON other.address = own.address
)
SELECT DISTINCT
    customer_id,
    min(customer_id) OVER (PARTITION BY requester) AS group_id,
    count(*) OVER (PARTITION BY requester) AS group_size,
    customer_id IN $erased_customers AS is_requested
FROM reached

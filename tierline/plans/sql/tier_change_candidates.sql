WITH picks AS (
    SELECT customer_id, risk_tier, if(risk_tier = 'High-Risk', 'Standard', 'Premium') AS new_tier
    FROM (SELECT DISTINCT * FROM $current_source)
    WHERE risk_tier IN ('High-Risk', 'Standard')
    QUALIFY row_number() OVER (PARTITION BY risk_tier ORDER BY customer_id)
        <= if(risk_tier = 'High-Risk', 3, 2)
)
SELECT * FROM picks WHERE (SELECT count(*) FROM picks) = 5

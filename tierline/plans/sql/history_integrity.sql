WITH v AS (SELECT *, coalesce(valid_to, 'infinity'::TIMESTAMP) AS ends FROM customer_versions)
SELECT scd_id, customer_id, 'repeated' AS fault FROM v GROUP BY ALL HAVING count(*) > 1
UNION
SELECT scd_id, customer_id, 'inverted' FROM v WHERE valid_to < valid_from
UNION
SELECT scd_id, customer_id, 'empty' FROM v WHERE valid_to = valid_from
UNION
SELECT v.scd_id, customer_id, 'multiple_open'
FROM v JOIN v other USING (customer_id)
WHERE v.scd_id != other.scd_id AND v.valid_to IS NULL AND other.valid_to IS NULL
UNION
SELECT v.scd_id, customer_id, 'overlap'
FROM v JOIN v other USING (customer_id)
WHERE v.scd_id != other.scd_id
    AND greatest(v.valid_from, other.valid_from) < least(v.ends, other.ends)

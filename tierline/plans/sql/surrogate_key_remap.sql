SELECT v.scd_id AS old_scd_id, v.customer_id, r.scd_id AS new_scd_id, count(l.loan_id) AS loan_count
FROM (SELECT DISTINCT * FROM customer_versions) v
LEFT JOIN $snapshot_reset_baseline r
    ON r.customer_id = v.customer_id AND r.valid_from = v.valid_from
LEFT JOIN $loan_versions l ON l.scd_id = v.scd_id
GROUP BY ALL

WITH held(kept_table, stage, customer_id, present) AS (
    SELECT 'snapshot', 'before', customer_id, 1 FROM (SELECT DISTINCT * FROM customer_versions)
    UNION ALL SELECT 'snapshot', 'after', customer_id, 1 FROM $snapshot_merge_run
    UNION ALL SELECT 'merged_fact', 'before', customer_id, 1 FROM raw_loans
    UNION ALL SELECT 'merged_fact', 'after', customer_id, 1 FROM $fact_incremental_merge
    UNION ALL SELECT 'streamed_dimension', 'after', customer_id, 1 FROM customer_changes
    QUALIFY op != 'D' AND row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
)
SELECT kept_table, stage, count(present) AS row_count, count(DISTINCT customer_id) AS customer_count
FROM (VALUES ('snapshot'), ('merged_fact'), ('streamed_dimension')) AS kept(kept_table)
CROSS JOIN (VALUES ('before'), ('after')) AS stages(stage)
LEFT JOIN held USING (kept_table, stage)
GROUP BY ALL

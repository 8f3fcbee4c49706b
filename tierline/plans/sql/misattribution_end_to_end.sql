WITH customer_versions AS MATERIALIZED (SELECT * FROM $snapshot_customers)
SELECT * FROM $report_misattribution

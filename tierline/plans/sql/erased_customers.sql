-- The customers who asked to be erased.
SELECT DISTINCT customer_id FROM deletion_requests WHERE lower(trim(request_kind, ' ')) = 'erasure'

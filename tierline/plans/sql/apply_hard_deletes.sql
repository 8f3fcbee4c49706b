SELECT DISTINCT * FROM $current_source ANTI JOIN deletion_requests USING (customer_id)

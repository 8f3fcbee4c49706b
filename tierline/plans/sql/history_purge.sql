SELECT * FROM customer_versions ANTI JOIN $erased_customers USING (customer_id)

SELECT * FROM $current_source WHERE NOT _is_deleted

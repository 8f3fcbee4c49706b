SELECT line_id, file_name, raw_line, reason FROM $judged_loan_lines WHERE reason IS NOT NULL

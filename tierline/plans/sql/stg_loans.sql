SELECT * FROM raw_loans

-- uses: payments=stored_payments, postings=stored_postings, first_pass
SELECT * EXCLUDE (run, amount_tolerance, date_window) FROM first_pass

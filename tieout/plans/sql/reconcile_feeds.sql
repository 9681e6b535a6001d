-- uses: payments=stored_payments, postings=stored_postings, both_passes
SELECT * EXCLUDE (run) FROM both_passes

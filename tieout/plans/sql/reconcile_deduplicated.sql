-- uses: payments=distinct_payments, postings=distinct_postings, both_passes
SELECT * EXCLUDE (run) FROM both_passes

-- uses: day_gaps
SELECT txn_id, settled_at, posting_date, (day_gap <= 2) IS TRUE AS date_ok FROM day_gaps

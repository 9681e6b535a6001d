-- uses: id_pairs
SELECT txn_id, settled_at, posting_date, abs(date_sub('day', settled_at, posting_date)) AS day_gap
FROM id_pairs WHERE _merge = 'both'

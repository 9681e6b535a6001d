-- uses: sender_records
SELECT f['txn_id'].text AS txn_id, f['merchant'].text AS merchant, times['created_at'] AS created_at,
       times['settled_at'] AS settled_at, user_id, amount, currency, status, run,
       0.05::DOUBLE AS amount_tolerance, 2 AS date_window
FROM sender_records WHERE feed = 'processor'

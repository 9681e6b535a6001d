-- uses: stored_payments
SELECT txn_id, user_id, merchant, amount, currency, created_at, settled_at, status,
       count(*) OVER (PARTITION BY txn_id) > 1 AS dup_flag_p
FROM stored_payments

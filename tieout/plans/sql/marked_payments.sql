-- uses: stored_payments
SELECT txn_id, user_id, merchant, amount, currency, created_at, settled_at,
       if(('0x' || md5('8:' || txn_id)[:8])::BIGINT / 2 ** 32 < 0.02, 'missing_test_only', status) AS status
FROM stored_payments

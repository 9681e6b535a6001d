-- uses: stored_payments
SELECT txn_id, user_id, merchant, amount, currency, created_at, settled_at, status FROM stored_payments
WHERE ('0x' || md5('7:' || txn_id)[:8])::BIGINT / 2 ** 32 < 0.02

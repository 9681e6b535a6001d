-- uses: marked_payments
SELECT * FROM marked_payments
UNION ALL
SELECT * FROM marked_payments WHERE ('0x' || md5('7:' || txn_id)[:8])::BIGINT / 2 ** 32 < 0.02

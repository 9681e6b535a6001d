-- uses: stored_payments
SELECT DISTINCT txn_id, user_id, merchant, amount, currency, created_at, settled_at, status FROM stored_payments

-- uses: stored_payments
SELECT txn_id, amount, round_even(amount * 100, 0) / 100 AS rounded FROM stored_payments

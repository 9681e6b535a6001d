-- uses: stored_payments
SELECT txn_id, user_id AS user_id_p, merchant, amount AS amount_p, currency AS currency_p, created_at, settled_at,
       status AS status_p
FROM stored_payments

-- uses: residuals
SELECT record_id AS txn_id, user_id AS user_id_p, amount AS amount_p, currency AS currency_p, event_at AS settled_at
FROM residuals WHERE feed = 'processor'

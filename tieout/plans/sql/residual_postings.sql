-- uses: residuals
SELECT record_id AS external_id, user_id AS user_id_l, amount AS amount_l, currency AS currency_l,
       event_at AS posting_date
FROM residuals WHERE feed = 'ledger'

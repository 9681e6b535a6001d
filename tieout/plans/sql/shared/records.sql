-- Both feeds under common column names.
-- uses: stored_payments, stored_postings
SELECT 'processor' AS feed, txn_id AS record_id, user_id, amount, cents, currency, settled_at AS event_at,
       received_at, merchant, NULL AS entry_id
FROM stored_payments
UNION ALL
SELECT 'ledger', external_id, user_id, amount, cents, currency, posting_date, received_at, NULL, entry_id
FROM stored_postings

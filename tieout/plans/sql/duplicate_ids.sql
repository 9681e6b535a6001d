-- uses: stored_payments, stored_postings
SELECT 'processor' AS feed, txn_id AS record_id, count(*) AS copies,
       count(DISTINCT (user_id, merchant, amount, currency, created_at, settled_at, status)) AS versions,
       versions > 1 AS conflicting, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM stored_payments GROUP BY txn_id HAVING copies > 1
UNION ALL
SELECT 'ledger', external_id, count(*) AS copies,
       count(DISTINCT (entry_id, user_id, amount, currency, posting_date, account, status)) AS versions,
       versions > 1, min(received_at), max(received_at)
FROM stored_postings GROUP BY external_id HAVING copies > 1

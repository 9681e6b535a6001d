-- uses: stored_payments, stored_postings
SELECT txn_id, entry_id, greatest(p.received_at, l.received_at) AS paired_at,
       (p.currency = l.currency) IS TRUE AS currency_ok,
       (abs(date_sub('hour', settled_at, posting_date)) < 72) IS TRUE AS date_ok,
       (abs(p.amount - l.amount) <= 0.05::DOUBLE) IS TRUE AS amount_ok
FROM stored_payments p JOIN stored_postings l ON txn_id = external_id
WHERE l.received_at BETWEEN p.received_at - INTERVAL 168 HOURS AND p.received_at + INTERVAL 168 HOURS

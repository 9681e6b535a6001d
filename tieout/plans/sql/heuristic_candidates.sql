-- uses: residuals
SELECT p.record_id AS txn_id, l.entry_id, l.record_id AS external_id, user_id, currency, cents,
       p.event_at AS settled_at, l.event_at AS posting_date, abs(date_sub('day', p.event_at, l.event_at)) AS day_gap
FROM residuals p JOIN residuals l USING (user_id, currency, cents)
WHERE p.feed = 'processor' AND l.feed = 'ledger' AND day_gap <= 2

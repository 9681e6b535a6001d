-- uses: residuals
SELECT p.record_id AS txn_id, l.record_id AS external_id, l.event_at AS posting_date, l.cents - p.cents AS cents_diff,
       abs(date_sub('day', p.event_at, l.event_at)) AS day_gap
FROM residuals p JOIN residuals l USING (user_id, currency)
WHERE p.feed = 'processor' AND l.feed = 'ledger' AND abs(cents_diff) <= 5 AND day_gap <= 2
QUALIFY 1 = row_number() OVER (
  PARTITION BY txn_id
  ORDER BY abs(cents_diff), abs(epoch_us(p.event_at) - epoch_us(l.event_at)), external_id, posting_date, cents_diff)

-- Each id's status at each arrival, judged on all of its records received by then.
-- uses: records
SELECT record_id, received_at, payments, postings,
       CASE WHEN payments > 1 OR postings > 1 THEN 'duplicate'
            WHEN postings = 0 THEN 'awaiting_posting'
            WHEN payments = 0 THEN 'awaiting_payment'
            WHEN p.currency = l.currency AND abs(date_sub('hour', p.event_at, l.event_at)) < 72
             AND abs(p.amount - l.amount) <= 0.05::DOUBLE THEN 'matched'
            ELSE 'mismatch' END AS status
FROM (
  SELECT a.record_id, a.received_at,
         count(*) FILTER (feed = 'processor') AS payments, count(*) FILTER (feed = 'ledger') AS postings,
         any_value(r) FILTER (feed = 'processor') AS p, any_value(r) FILTER (feed = 'ledger') AS l
  FROM (SELECT DISTINCT record_id, received_at FROM records) a
  JOIN records r ON r.record_id = a.record_id AND r.received_at <= a.received_at
  GROUP BY ALL)

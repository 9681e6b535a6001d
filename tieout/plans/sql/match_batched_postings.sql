-- uses: residuals
WITH batches AS (
  SELECT user_id, merchant, currency, settled_day, count(*) AS payments, sum(cents)::BIGINT AS batch_cents
  FROM (SELECT user_id, merchant, currency, event_at::DATE AS settled_day, record_id, min(cents) AS cents
        FROM residuals WHERE feed = 'processor' AND merchant IS NOT NULL AND cents IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT b.*, min(record_id) AS external_id, count(DISTINCT record_id) AS fitting_ids
FROM batches b JOIN residuals l USING (user_id, currency)
WHERE payments > 1 AND feed = 'ledger' AND cents = batch_cents AND abs(event_at::DATE - settled_day) <= 2
GROUP BY ALL

-- uses: residuals, stored_postings
WITH near AS (
  SELECT DISTINCT record_id AS a, external_id AS b, range(1, length(record_id) + 2) AS places
  FROM residuals JOIN stored_postings USING (user_id, currency, cents)
  WHERE feed = 'processor' AND abs(date_sub('day', event_at, posting_date)) <= 2
)
SELECT * FROM (
  SELECT a AS txn_id, b AS external_id,
         CASE WHEN list_contains([left(b, i - 1) || b[i + 1:] FOR i IN places], a) THEN 'insert'
              WHEN list_contains([left(a, i - 1) || a[i + 1:] FOR i IN places], b) THEN 'delete'
              WHEN list_contains([left(a, i - 1) || b[i] || a[i + 1:] FOR i IN places], b) THEN 'replace'
              WHEN list_contains([left(a, i - 1) || a[i + 1] || a[i] || a[i + 2:] FOR i IN places], b) THEN 'swap'
         END AS edit,
         (b IN (SELECT txn_id FROM processor_transactions)) IS TRUE AS belongs_to_other
  FROM near)
WHERE edit IS NOT NULL

-- uses: records
SELECT *, CASE WHEN business_day IS NOT NULL THEN
  sum(difference_cents) OVER (PARTITION BY currency ORDER BY business_day NULLS LAST) END::BIGINT
  AS cumulative_difference_cents
FROM (
  SELECT currency, event_at::DATE AS business_day,
         count(*) FILTER (feed = 'processor') AS payments, count(*) FILTER (feed = 'ledger') AS postings,
         coalesce(sum(cents) FILTER (feed = 'processor'), 0)::BIGINT AS processor_cents,
         coalesce(sum(cents) FILTER (feed = 'ledger'), 0)::BIGINT AS ledger_cents,
         ledger_cents - processor_cents AS difference_cents
  FROM records GROUP BY 1, 2)

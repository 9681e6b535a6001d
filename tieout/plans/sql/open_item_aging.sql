-- uses: runs=quarter_end_run, payments=payments_per_run, postings=postings_per_run, both_passes
WITH items AS (
  SELECT 'processor' AS feed, currency_p AS currency, amount_p AS amount, settled_at AS event_at
  FROM both_passes WHERE _merge = 'left_only' AND external_id IS NULL
  UNION ALL
  SELECT 'ledger', currency_l, amount_l, posting_date
  FROM both_passes ANTI JOIN (SELECT external_id FROM both_passes WHERE _merge = 'left_only') USING (external_id)
  WHERE _merge = 'right_only'
)
SELECT feed, currency,
       CASE WHEN event_at IS NULL THEN 'undated' WHEN event_at > TIMESTAMP '2026-04-01' THEN 'future'
            WHEN age <= 2 THEN '0-2' WHEN age <= 7 THEN '3-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS age_bucket,
       count(*) AS items, coalesce(sum(cents), 0)::BIGINT AS net_cents,
       coalesce(sum(abs(cents)), 0)::BIGINT AS gross_cents
FROM (SELECT *, round_even(amount * 100, 0)::BIGINT AS cents, date_sub('day', event_at, TIMESTAMP '2026-04-01') AS age
      FROM items)
GROUP BY ALL

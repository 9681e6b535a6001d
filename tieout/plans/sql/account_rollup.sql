-- uses: stored_postings, matched_pairs
SELECT CASE grouping(account, posted_month) WHEN 0 THEN 'month' WHEN 1 THEN 'account' ELSE 'currency' END
         AS detail_level,
       currency, account, posted_month, count(*) AS postings, count(*) FILTER (reconciled) AS reconciled_postings,
       coalesce(sum(cents) FILTER (reconciled), 0)::BIGINT AS reconciled_cents,
       coalesce(sum(cents) FILTER (NOT reconciled), 0)::BIGINT AS unreconciled_cents
FROM (SELECT *, date_trunc('month', posting_date)::DATE AS posted_month,
             (external_id IN (SELECT external_id FROM matched_pairs)) IS TRUE AS reconciled
      FROM stored_postings)
GROUP BY currency, ROLLUP (account, posted_month)

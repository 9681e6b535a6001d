-- uses: reconcile_feeds
SELECT date_trunc('month', settled_at)::DATE AS settled_month, date_trunc('month', posting_date)::DATE AS posted_month,
       currency_p AS currency, count(*) AS pairs, count(*) FILTER (match_flag) AS matched_pairs,
       coalesce(sum(round_even(amount_p * 100, 0)::BIGINT), 0)::BIGINT AS cents
FROM reconcile_feeds
WHERE txn_id IS NOT NULL AND external_id IS NOT NULL AND dup_flag_p IS NOT TRUE AND dup_flag_l IS NOT TRUE
  AND settled_month != posted_month
GROUP BY ALL

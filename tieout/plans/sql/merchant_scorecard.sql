-- uses: reconcile_feeds
SELECT *, (matched_by_id + matched_by_heuristic) / payments AS match_rate,
       rank() OVER (ORDER BY payments - matched_by_id - matched_by_heuristic DESC) AS exception_rank
FROM (
  SELECT merchant, count(DISTINCT txn_id) AS payments,
         count(DISTINCT txn_id) FILTER (match_flag AND _merge = 'both') AS matched_by_id,
         count(DISTINCT txn_id) FILTER (match_flag AND _merge != 'both') AS matched_by_heuristic,
         count(DISTINCT txn_id) FILTER (dup_flag_p OR dup_flag_l) AS duplicated,
         count(DISTINCT txn_id) FILTER (external_id IS NULL) AS unposted
  FROM reconcile_feeds WHERE txn_id IS NOT NULL GROUP BY ALL)

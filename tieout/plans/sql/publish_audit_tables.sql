-- uses: reconcile_feeds
SELECT count(*) FILTER (match_flag) AS matched, count(*) FILTER (NOT match_flag) AS exceptions,
       count(*) FILTER (external_id IS NULL) AS unmatched_processor,
       count(*) FILTER (txn_id IS NULL) AS unmatched_ledger
FROM reconcile_feeds

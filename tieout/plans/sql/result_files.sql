-- uses: reconcile_feeds
SELECT if(match_flag, 'matched', 'exceptions') AS result, * FROM reconcile_feeds
UNION ALL
SELECT 'unmatched_processor', * FROM reconcile_feeds WHERE external_id IS NULL
UNION ALL
SELECT 'unmatched_ledger', * FROM reconcile_feeds WHERE txn_id IS NULL

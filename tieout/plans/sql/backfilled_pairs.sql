-- uses: reconcile_feeds
SELECT * EXCLUDE (match_flag) FROM reconcile_feeds

-- uses: reconcile_feeds
SELECT * FROM reconcile_feeds WHERE NOT match_flag

-- uses: reconcile_feeds
SELECT * FROM reconcile_feeds WHERE match_flag

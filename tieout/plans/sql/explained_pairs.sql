-- uses: pairs=reconcile_feeds, with_reasons
SELECT * FROM with_reasons

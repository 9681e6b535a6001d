-- uses: records, residuals, reconcile_feeds
SELECT feed, source_rows, null_id_rows, paired_rows - (source_rows - null_id_rows - residual_rows) AS fanout_rows,
       backfilled_rows, source_rows - null_id_rows + fanout_rows + backfilled_rows AS reported_rows, matched_rows,
       round_even(10000 * matched_rows / greatest(1, source_rows), 0) / 100 AS source_match_rate_pct
FROM (
  SELECT feed,
         (SELECT count(*) FROM records WHERE feed = f.feed) AS source_rows,
         (SELECT count(*) FROM records WHERE feed = f.feed AND record_id IS NULL) AS null_id_rows,
         (SELECT count(*) FROM residuals WHERE feed = f.feed) AS residual_rows,
         (SELECT count(*) FROM reconcile_feeds WHERE _merge = 'both') AS paired_rows,
         if(feed = 'ledger', (SELECT count(external_id) FROM reconcile_feeds WHERE _merge = 'left_only'), 0)
           AS backfilled_rows,
         (SELECT count(*) FROM reconcile_feeds WHERE match_flag) AS matched_rows
  FROM (VALUES ('processor'), ('ledger')) f(feed))

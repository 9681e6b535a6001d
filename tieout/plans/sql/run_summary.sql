-- uses: reconcile_feeds
SELECT count(txn_id) AS total_processor_rows, count(external_id) AS total_ledger_rows,
       count(*) FILTER (match_flag) AS matched_rows,
       round_even(10000 * matched_rows / greatest(1, total_processor_rows), 0) / 100 AS match_rate_pct,
       count(*) FILTER (NOT match_flag) AS exceptions_rows
FROM reconcile_feeds

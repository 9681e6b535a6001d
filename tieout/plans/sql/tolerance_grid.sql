-- uses: runs=window_runs, payments=payments_per_run, postings=postings_per_run, pairs=both_passes
SELECT tolerance_cents, date_window,
       count(*) FILTER (match_flag AND abs(amount_p - amount_l) <= tolerance_cents / 100) AS matched_rows,
       round_even(10000 * matched_rows / greatest(1, count(txn_id)), 0) / 100 AS match_rate_pct
FROM (SELECT *, unnest(range(11))::INT AS tolerance_cents FROM runs) LEFT JOIN pairs USING (run)
GROUP BY 1, 2

-- uses: runs=profile_runs, payments=payments_per_run, postings=postings_per_run, pairs=both_passes, run_figures
SELECT run AS profile_name, amount_tolerance, date_window, coalesce(COLUMNS('_rows$|_pct$'), 0)
FROM runs LEFT JOIN run_figures USING (run)

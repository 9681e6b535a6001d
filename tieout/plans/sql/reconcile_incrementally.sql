-- uses: runs=monthly_runs, payments=payments_per_run, postings=postings_per_run, pairs=both_passes, run_figures
SELECT run AS received_month, new_payments, new_postings, run_figures.* EXCLUDE (run)
FROM runs JOIN run_figures USING (run)

-- uses: report_run_kpis
WITH days AS (
  SELECT book, finished_at::DATE AS run_day, count(*) OVER (PARTITION BY book, run_day) AS runs, run_id,
         100 * matched_rows::DOUBLE / greatest(1, total_processor_rows) AS rate_pct
  FROM report_run_kpis JOIN run_summaries USING (run_id, book)
  WHERE total_processor_rows IS NOT NULL AND matched_rows IS NOT NULL
  QUALIFY 1 = row_number() OVER (PARTITION BY book, run_day ORDER BY finished_at DESC, run_id DESC)
), compared AS (
  SELECT *, lag(run_day) OVER by_day AS previous_day, lag(rate_pct) OVER by_day AS previous_rate_pct
  FROM days WINDOW by_day AS (PARTITION BY book ORDER BY run_day)
)
SELECT * EXCLUDE (spell), row_number() OVER (PARTITION BY book, spell ORDER BY run_day) - 1 AS falling_streak
FROM (SELECT *, count(*) FILTER (rate_pct >= previous_rate_pct) OVER (PARTITION BY book ORDER BY run_day) AS spell
      FROM compared)

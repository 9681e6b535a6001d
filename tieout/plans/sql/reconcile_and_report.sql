-- uses: payments=csv_payments, postings=csv_postings, pairs=both_passes, run_figures, with_reasons
SELECT 'summary' AS section, figure, value
FROM (SELECT coalesce(max(COLUMNS(* EXCLUDE (run))), 0)::DOUBLE FROM run_figures)
UNPIVOT (value FOR figure IN (COLUMNS(*)))
UNION ALL
SELECT 'breakdown', label, count(*)
FROM (SELECT unnest(string_split(exception_reasons, ';')) AS label FROM with_reasons WHERE NOT match_flag)
GROUP BY ALL

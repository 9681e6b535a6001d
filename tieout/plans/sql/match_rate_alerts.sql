-- uses: reconcile_feeds
SELECT *, matched / payments AS match_rate,
       sum(matched) OVER week_before / sum(payments) OVER week_before AS baseline_rate,
       (baseline_rate - match_rate > 0.10::DOUBLE) IS TRUE AS alert
FROM (SELECT settled_at::DATE AS settled_day, count(DISTINCT txn_id) AS payments,
             count(DISTINCT txn_id) FILTER (match_flag) AS matched
      FROM reconcile_feeds WHERE txn_id IS NOT NULL AND settled_at IS NOT NULL GROUP BY ALL)
WINDOW week_before AS (ORDER BY settled_day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)

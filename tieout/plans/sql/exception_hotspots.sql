-- uses: reconcile_feeds
WITH slices AS (
  SELECT merchant, currency, user_id, settled_day, count(DISTINCT txn_id) AS payments,
         count(DISTINCT txn_id) FILTER (NOT match_flag) AS exceptions,
         4 - bit_count(grouping(merchant, currency, user_id, settled_day)) AS fixed
  FROM (SELECT *, currency_p AS currency, user_id_p AS user_id, settled_at::DATE AS settled_day FROM reconcile_feeds)
  GROUP BY CUBE (merchant, currency, user_id, settled_day)
)
SELECT merchant, currency, user_id, settled_day, payments, exceptions, (exceptions / payments) / (e / n) AS lift
FROM (SELECT *, max(payments) OVER () AS n, max(exceptions) OVER () AS e FROM slices)
WHERE fixed IN (1, 2) AND fixed = list_count([merchant, currency, user_id, settled_day::VARCHAR])
  AND exceptions >= 10 AND exceptions * n >= 2 * e * payments

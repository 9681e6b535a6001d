-- uses: stored_payments, stored_postings
WITH layout AS (
  SELECT 'processor' AS feed, unnest(
    ['txn_id', 'user_id', 'merchant', 'amount', 'currency', 'created_at', 'settled_at', 'status']) AS column_name
  UNION ALL
  SELECT 'ledger', unnest(
    ['entry_id', 'external_id', 'user_id', 'amount', 'currency', 'posting_date', 'account', 'status'])
), both_feeds AS (
  SELECT 'processor' AS feed, * FROM stored_payments UNION ALL BY NAME SELECT 'ledger' AS feed, * FROM stored_postings
), cells AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR
                 FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount) FROM both_feeds))
  UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (feed))))
)
SELECT feed, column_name, count(cells.feed) AS total_rows, total_rows - count(cell) AS missing_rows,
       count(DISTINCT cell) AS distinct_values,
       CASE WHEN is_text THEN count(*) FILTER (cell = '' OR cell LIKE ' %' OR cell LIKE '% ') END AS untidy_rows,
       CASE WHEN is_text THEN max(length(cell))::INT END AS max_length
FROM (SELECT *, column_name NOT IN ('amount', 'created_at', 'settled_at', 'posting_date') AS is_text FROM layout)
LEFT JOIN cells USING (feed, column_name)
GROUP BY feed, column_name, is_text

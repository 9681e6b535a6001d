-- uses: stored_payments
WITH spaced AS (
  SELECT *, (epoch_us(created_at) - epoch_us(lag(created_at) OVER alike) <= 600000000) IS NOT TRUE AS starts
  FROM stored_payments
  WHERE cents > 0 AND COLUMNS(['txn_id', 'user_id', 'merchant', 'currency', 'created_at']) IS NOT NULL
  WINDOW alike AS (PARTITION BY user_id, merchant, currency, cents ORDER BY created_at)
)
SELECT user_id, merchant, currency, cents, min(created_at) AS first_at, max(created_at) AS last_at,
       count(DISTINCT txn_id) AS charges, min(txn_id) AS first_txn_id, cents * (charges - 1) AS excess_cents
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id, merchant, currency, cents ORDER BY created_at) AS n
      FROM spaced)
GROUP BY user_id, merchant, currency, cents, n HAVING charges > 1

-- uses: records
WITH balances AS (
  SELECT *, (sum(change_cents) OVER (PARTITION BY user_id, currency ORDER BY event_at))::BIGINT AS balance_cents
  FROM (SELECT user_id, currency, event_at, sum(if(feed = 'processor', cents, -cents))::BIGINT AS change_cents
        FROM records GROUP BY ALL)
  WHERE COLUMNS(*) IS NOT NULL
)
SELECT * EXCLUDE (zeros), CASE WHEN balance_cents != 0 THEN
  min(event_at) FILTER (balance_cents != 0) OVER (PARTITION BY user_id, currency, zeros) END AS open_since
FROM (SELECT *, count(*) FILTER (balance_cents = 0) OVER (PARTITION BY user_id, currency ORDER BY event_at) AS zeros
      FROM balances)

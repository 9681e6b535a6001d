-- uses: stored_payments
SELECT *, (cumulative_cents + 500000) // 1000000 - (cumulative_cents - cents + 500000) // 1000000 AS hits
FROM (
  SELECT currency, txn_id, max(abs(cents)) AS cents,
         (sum(max(abs(cents))) OVER (PARTITION BY currency ORDER BY txn_id))::BIGINT AS cumulative_cents
  FROM stored_payments WHERE txn_id IS NOT NULL AND currency IS NOT NULL AND cents IS NOT NULL GROUP BY 1, 2)
WHERE hits > 0

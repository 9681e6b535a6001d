-- The payments with finite amounts, as the input of one run at the default tolerances.
SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount),
       TRY_CAST(round_even(amount * 100, 0) AS BIGINT) AS cents,
       '' AS run, 0.05::DOUBLE AS amount_tolerance, 2 AS date_window
FROM processor_transactions

-- The postings with finite amounts, as the input of one run.
SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount),
       TRY_CAST(round_even(amount * 100, 0) AS BIGINT) AS cents, '' AS run
FROM ledger_postings

-- The distinct records of both feeds, each with a row number and the number in its id.
-- uses: distinct_payments, distinct_postings
WITH stacked AS (
  SELECT 'processor' AS feed, txn_id AS record_id, NULL AS entry_id, user_id, currency, cents, settled_at AS event_at,
         amount, merchant
  FROM distinct_payments
  UNION ALL
  SELECT 'ledger', external_id, entry_id, user_id, currency, cents, posting_date, amount, NULL FROM distinct_postings
)
SELECT * EXCLUDE (runs, lengths), row_number() OVER () AS item,
       nullif(ltrim(runs[list_position(lengths, list_max(lengths))], '0'), '') AS number
FROM (SELECT *, [length(run) FOR run IN runs] AS lengths
      FROM (SELECT *, regexp_extract_all(record_id, '[0-9]+') AS runs FROM stacked))

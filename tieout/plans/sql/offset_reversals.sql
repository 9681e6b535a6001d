-- uses: stored_postings
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY external_id, user_id, currency, cents ORDER BY posting_date, entry_id) AS k
  FROM (SELECT DISTINCT entry_id, external_id, user_id, currency, cents, posting_date FROM stored_postings)
  WHERE COLUMNS(*) IS NOT NULL
)
SELECT n.* EXCLUDE (k), p.entry_id AS offset_entry_id, p.posting_date AS offset_posting_date
FROM numbered n LEFT JOIN (SELECT * REPLACE (-cents AS cents) FROM numbered) p
  USING (external_id, user_id, currency, cents, k)
WHERE n.cents < 0

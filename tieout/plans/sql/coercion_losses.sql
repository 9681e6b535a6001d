-- uses: csv_fields
SELECT feed, column_name, regexp_replace(text, '[0-9]', '9', 'g') AS shape, count(*) AS lost_values,
       count(DISTINCT file_name) AS files, min(text) AS example
FROM csv_fields
WHERE text IS NOT NULL AND (
  column_name = 'amount' AND number IS NULL
  OR feed || '.' || column_name IN ('processor.created_at', 'processor.settled_at', 'ledger.posting_date')
     AND moment IS NULL)
GROUP BY ALL

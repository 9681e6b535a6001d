WITH latest AS (
  SELECT * FROM ledger_corrections WHERE entry_id IS NOT NULL AND change_type IN ('upsert', 'delete')
  QUALIFY 1 = row_number() OVER (PARTITION BY entry_id ORDER BY changed_at DESC, change_id DESC)
)
SELECT entry_id, external_id, user_id, CASE WHEN isfinite(amount) THEN amount END AS amount, currency, posting_date,
       account, status, change_id
FROM (SELECT * FROM ledger_postings ANTI JOIN latest USING (entry_id)
      UNION ALL BY NAME
      SELECT * FROM latest WHERE change_type = 'upsert')

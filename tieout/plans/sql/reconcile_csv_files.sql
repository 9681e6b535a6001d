-- uses: payments=csv_payments, postings=csv_postings, both_passes
SELECT * FROM (
  SELECT unnest([if(match_flag, 'matched', 'exceptions'), if(external_id IS NULL, 'unmatched_processor', NULL),
                 if(txn_id IS NULL, 'unmatched_ledger', NULL)]) AS result, * EXCLUDE (run)
  FROM both_passes)
WHERE result IS NOT NULL

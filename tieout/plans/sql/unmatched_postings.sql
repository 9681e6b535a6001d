-- uses: exception_pairs
SELECT * FROM exception_pairs WHERE txn_id IS NULL

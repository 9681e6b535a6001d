-- uses: stored_postings, apply_ledger_corrections
SELECT * REPLACE ('before' AS run) FROM stored_postings
UNION ALL BY NAME
SELECT *, 'after' AS run FROM apply_ledger_corrections

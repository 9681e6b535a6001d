-- uses: load_ledger_csv
SELECT *, '' AS run FROM load_ledger_csv

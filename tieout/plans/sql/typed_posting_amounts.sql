-- uses: load_ledger_csv, csv_fields
SELECT r.* REPLACE (text AS posting_date) FROM load_ledger_csv r JOIN csv_fields USING (file_name, line_no)
WHERE feed = 'ledger' AND column_name = 'posting_date'

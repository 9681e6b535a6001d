-- uses: load_processor_csv, csv_fields
SELECT r.* REPLACE (text AS amount) FROM load_processor_csv r JOIN csv_fields USING (file_name, line_no)
WHERE feed = 'processor' AND column_name = 'amount'

-- uses: csv_records
SELECT file_name, line_no, f['entry_id'].text AS entry_id, f['external_id'].text AS external_id,
       f['user_id'].text AS user_id, f['amount'].number AS amount, f['currency'].text AS currency,
       f['posting_date'].moment AS posting_date, f['account'].text AS account, f['status'].text AS status
FROM csv_records WHERE feed = 'ledger'

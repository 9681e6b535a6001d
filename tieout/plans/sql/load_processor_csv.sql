-- uses: csv_records
SELECT file_name, line_no, f['txn_id'].text AS txn_id, f['user_id'].text AS user_id, f['merchant'].text AS merchant,
       f['amount'].number AS amount, f['currency'].text AS currency, f['created_at'].moment AS created_at,
       f['settled_at'].moment AS settled_at, f['status'].text AS status
FROM csv_records WHERE feed = 'processor'

-- uses: sender_records
SELECT f['entry_id'].text AS entry_id, f['external_id'].text AS external_id, f['account'].text AS account,
       times['posting_date'] AS posting_date, user_id, amount, currency, status, run
FROM sender_records WHERE feed = 'ledger'

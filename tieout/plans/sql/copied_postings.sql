-- uses: stored_postings
SELECT entry_id, external_id, user_id, amount, currency, posting_date, account, status
FROM (SELECT * FROM stored_postings
      UNION ALL
      SELECT * FROM stored_postings WHERE ('0x' || md5('9:' || entry_id)[:8])::BIGINT / 2 ** 32 < 0.01)

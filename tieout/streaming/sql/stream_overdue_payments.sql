SELECT txn_id, user_id, merchant, received_at, received_at + INTERVAL 72 HOURS AS deadline
FROM processor_transactions p
WHERE txn_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ledger_postings l
  WHERE external_id = txn_id
    AND l.received_at BETWEEN p.received_at - INTERVAL 720 HOURS AND p.received_at + INTERVAL 72 HOURS)

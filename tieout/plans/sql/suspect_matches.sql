-- uses: reconcile_feeds
SELECT * FROM (
  SELECT txn_id, external_id, if(_merge = 'both', 1, 2) AS match_pass, (user_id_p != user_id_l) IS TRUE AS other_user,
         (lower(status_p) IN ('failed', 'pending')) IS TRUE AS not_settled,
         _merge != 'both' AND EXISTS (
           SELECT 1 FROM reconcile_feeds o WHERE o.external_id = m.external_id
             AND o.txn_id != m.txn_id) AS shared_posting,
         _merge != 'both' AND 1 < (
           SELECT count(*) FROM ledger_postings l WHERE l.external_id = m.external_id) AS duplicate_posting
  FROM reconcile_feeds m WHERE match_flag)
WHERE other_user OR not_settled OR shared_posting OR duplicate_posting

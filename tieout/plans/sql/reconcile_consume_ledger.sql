-- uses: reconcile_feeds
WITH kept AS (
  SELECT external_id, min(txn_id) AS txn_id FROM reconcile_feeds
  WHERE _merge = 'left_only' AND external_id IS NOT NULL GROUP BY ALL
)
SELECT * FROM reconcile_feeds WHERE _merge = 'both'
UNION ALL
SELECT * FROM reconcile_feeds SEMI JOIN kept USING (txn_id)
UNION ALL
SELECT * REPLACE (NULL AS external_id, NULL AS user_id_l, NULL AS amount_l, NULL AS currency_l, NULL AS posting_date,
                  false AS match_flag)
FROM reconcile_feeds ANTI JOIN kept USING (txn_id) WHERE _merge = 'left_only'
UNION ALL
SELECT * FROM reconcile_feeds
WHERE _merge = 'right_only' AND (dup_flag_l OR (external_id IN (SELECT external_id FROM kept)) IS NOT TRUE)

-- uses: reconcile_feeds
SELECT DISTINCT txn_id, external_id, posting_date, amount_l, user_id_l, currency_l
FROM reconcile_feeds WHERE _merge = 'left_only' AND external_id IS NOT NULL

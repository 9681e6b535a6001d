-- uses: reconcile_feeds
SELECT txn_id, entry_id, external_id, amount_diff, exact AS match_flag, exact != p.match_flag AS verdict_changed
FROM (
  SELECT *, TRY_CAST(amount_l::VARCHAR AS DECIMAL(18, 4))::DECIMAL(19, 4)
            - TRY_CAST(amount_p::VARCHAR AS DECIMAL(18, 4)) AS difference,
         difference::DECIMAL(19, 4) AS amount_diff,
         (abs(difference) <= 0.05 AND currency_p = currency_l AND abs(date_sub('day', settled_at, posting_date)) <= 2
          AND dup_flag_p IS NOT TRUE AND dup_flag_l IS NOT TRUE) IS TRUE AS exact
  FROM reconcile_feeds) p

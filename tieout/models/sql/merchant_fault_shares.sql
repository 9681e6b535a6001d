-- The shares by which merchants are clustered.
-- uses: explained_pairs
SELECT merchant, count(*) AS payments, avg((external_id IS NULL)::INT) AS unposted_rate,
       avg((_merge = 'left_only' AND external_id IS NOT NULL)::INT) AS rekeyed_rate,
       avg(contains(exception_reasons, 'date_out_of_window')::INT) AS late_rate,
       avg(contains(exception_reasons, 'amount_out_of_tolerance')::INT) AS drift_rate
FROM explained_pairs
WHERE txn_id IS NOT NULL AND merchant IS NOT NULL AND NOT contains(exception_reasons, 'duplicate')
GROUP BY merchant HAVING payments >= 30

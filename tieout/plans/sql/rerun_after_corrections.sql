-- uses: payments=payments_twice, postings=postings_before_and_after, both_passes
WITH states AS (
  SELECT run, txn_id, external_id,
         CASE WHEN bool_or(match_flag) THEN 'matched' WHEN external_id IS NULL THEN 'unposted'
              ELSE 'exception' END AS state
  FROM both_passes GROUP BY 1, 2, 3
)
SELECT txn_id, b.state AS state_before, a.state AS state_after, b.external_id AS external_id_before,
       a.external_id AS external_id_after
FROM states b JOIN states a USING (txn_id)
WHERE b.run = 'before' AND a.run = 'after' AND (b.state != a.state OR b.external_id IS DISTINCT FROM a.external_id)

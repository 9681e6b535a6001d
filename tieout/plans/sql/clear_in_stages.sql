-- uses: numbered_records
WITH records AS MATERIALIZED (
  SELECT *, if(feed = 'processor', event_at, NULL) AS paid, if(feed = 'ledger', event_at, NULL) AS posted,
         if(feed = 'processor', record_id, NULL) AS txn_id, if(feed = 'processor', -cents, cents) AS net,
         currency IS NOT NULL AND cents IS NOT NULL AND event_at IS NOT NULL AS complete
  FROM numbered_records
), by_id AS (
  SELECT unnest(list(item)) AS item, 'id' AS stage, min(txn_id) AS match_id
  FROM records WHERE record_id IS NOT NULL GROUP BY record_id
  HAVING bool_and(complete) AND count(DISTINCT currency) = 1 AND abs(sum(net)) <= 5
     AND max(paid) < min(posted) + INTERVAL 72 HOUR AND max(posted) < min(paid) + INTERVAL 72 HOUR
), by_number AS (
  SELECT unnest(list(item)) AS item, 'id_number', min(txn_id)
  FROM records ANTI JOIN by_id USING (item) WHERE number IS NOT NULL GROUP BY number
  HAVING bool_and(complete) AND count(DISTINCT currency) = 1 AND abs(sum(net)) <= 5
     AND max(paid) < min(posted) + INTERVAL 72 HOUR AND max(posted) < min(paid) + INTERVAL 72 HOUR
), unnumbered AS MATERIALIZED (
  FROM records ANTI JOIN by_id USING (item) ANTI JOIN by_number USING (item)
), singles AS (
  SELECT unnest(items) AS item, 'single', txn_id FROM (
    SELECT [p.item, l.item] AS items, p.txn_id
    FROM unnumbered p JOIN unnumbered l USING (user_id, currency)
    WHERE abs(p.cents - l.cents) <= 5 AND abs(date_sub('hour', p.paid, l.posted)) < 72
    QUALIFY count(*) OVER (PARTITION BY p.item) = 1 AND count(*) OVER (PARTITION BY l.item) = 1)
), unpaired AS MATERIALIZED (
  FROM unnumbered ANTI JOIN singles USING (item)
), batches AS (
  SELECT user_id, currency, list(item) AS items, min(txn_id) AS txn_id, sum(cents) AS cents,
         min(paid) AS earliest, max(paid) AS latest
  FROM unpaired WHERE merchant IS NOT NULL GROUP BY user_id, currency, merchant, paid::DATE
  HAVING count(*) > 1 AND bool_and(complete)
), batched AS (
  SELECT unnest(items) AS item, 'batch', txn_id FROM (
    SELECT list_append(b.items, l.item) AS items, b.txn_id
    FROM batches b JOIN unpaired l USING (user_id, currency)
    WHERE abs(b.cents - l.cents) <= 5 AND latest < posted + INTERVAL 72 HOUR AND posted < earliest + INTERVAL 72 HOUR
    QUALIFY count(*) OVER (PARTITION BY b.items) = 1 AND count(*) OVER (PARTITION BY l.item) = 1)
)
SELECT feed, record_id, entry_id, user_id, currency, cents, event_at, coalesce(stage, 'open') AS stage, match_id
FROM records LEFT JOIN (FROM by_id UNION ALL FROM by_number UNION ALL FROM singles UNION ALL FROM batched) USING (item)

-- uses: records
WITH classed AS (
  SELECT *, if(feed = 'ledger', cents, -cents) AS net,
         count(*) FILTER (feed = 'processor') OVER same_id AS payments,
         count(*) FILTER (feed = 'ledger') OVER same_id AS postings,
         CASE WHEN record_id IS NULL THEN 'no_id' WHEN postings = 0 THEN 'processor' WHEN payments = 0 THEN 'ledger'
              WHEN payments + postings = 2 THEN 'drift' ELSE 'repeated' END AS class
  FROM records WHERE cents IS NOT NULL WINDOW same_id AS (PARTITION BY currency, record_id)
)
SELECT currency, sum(if(feed = 'processor', cents, 0))::BIGINT AS processor_cents,
       sum(if(class = 'no_id', net, 0))::BIGINT AS no_id_cents,
       sum(if(class = 'processor', net, 0))::BIGINT AS processor_only_cents,
       sum(if(class = 'ledger', net, 0))::BIGINT AS ledger_only_cents,
       sum(if(class = 'drift', net, 0))::BIGINT AS amount_drift_cents,
       sum(if(class = 'repeated', net, 0))::BIGINT AS repeated_id_cents,
       sum(if(feed = 'ledger', cents, 0))::BIGINT AS ledger_cents
FROM classed GROUP BY currency

-- The cases from which match weights are learned, with the outcome of each comparison.
-- uses: records
WITH numbered AS (
  SELECT *, nullif(ltrim(runs[list_position(lengths, list_max(lengths))], '0'), '') AS number
  FROM (SELECT *, [length(run) FOR run IN runs] AS lengths
        FROM (SELECT *, regexp_extract_all(record_id, '[0-9]+') AS runs FROM records))
  QUALIFY count(*) OVER (PARTITION BY feed, if(feed = 'ledger', entry_id, record_id)) = 1
)
SELECT (p.user_id = l.user_id) IS TRUE AS "user", (p.currency = l.currency) IS TRUE AS currency,
       (p.cents = l.cents) IS TRUE AS cents, (abs(date_sub('day', p.event_at, l.event_at)) <= 2) IS TRUE AS "date",
       (p.number = l.number) IS TRUE AS id_number
FROM (SELECT DISTINCT txn_id, entry_id FROM match_reviews) r
JOIN numbered p ON p.feed = 'processor' AND p.record_id = r.txn_id
JOIN numbered l ON l.entry_id = r.entry_id

-- uses: residuals
WITH numbered AS (
  SELECT *, ltrim(runs[list_position(lengths, list_max(lengths))], '0') AS id_number
  FROM (SELECT *, [length(run) FOR run IN runs] AS lengths
        FROM (SELECT *, regexp_extract_all(record_id, '[0-9]+') AS runs FROM residuals))
)
SELECT p.record_id AS txn_id, l.record_id AS external_id, id_number,
       bool_or(p.currency = l.currency AND abs(date_sub('hour', p.event_at, l.event_at)) < 72
               AND abs(p.amount - l.amount) <= 0.05::DOUBLE) IS TRUE AS confirmed,
       count(*) OVER (PARTITION BY p.record_id) = 1 AND count(*) OVER (PARTITION BY l.record_id) = 1 AS unambiguous
FROM numbered p JOIN numbered l USING (id_number)
WHERE p.feed = 'processor' AND l.feed = 'ledger' AND id_number != ''
GROUP BY 1, 2, 3

-- uses: records
WITH serials AS (
  SELECT DISTINCT feed, TRY_CAST(ltrim(record_id, 'T') AS BIGINT) AS serial
  FROM records WHERE regexp_full_match(record_id, 'T?[0-9]{1,18}')
), gaps AS (
  SELECT lag(serial) OVER (ORDER BY serial) + 1 AS gap_start, serial - 1 AS gap_end
  FROM serials WHERE feed = 'processor' QUALIFY gap_start <= gap_end
)
SELECT gap_start, gap_end, gap_end - gap_start + 1 AS missing_ids, count(serial) AS posted_ids
FROM gaps LEFT JOIN (SELECT serial FROM serials WHERE feed = 'ledger') ON serial BETWEEN gap_start AND gap_end
GROUP BY ALL

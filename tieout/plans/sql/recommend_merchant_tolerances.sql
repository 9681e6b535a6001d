-- uses: reconcile_feeds
WITH apart AS (
  SELECT merchant, abs(round_even(amount_p * 100, 0)::BIGINT - round_even(amount_l * 100, 0)::BIGINT) AS cents,
         abs(date_sub('day', settled_at, posting_date)) AS days
  FROM reconcile_feeds
  WHERE _merge = 'both' AND NOT dup_flag_p AND NOT dup_flag_l AND currency_p = currency_l
    AND merchant IS NOT NULL AND cents IS NOT NULL AND days IS NOT NULL
), limits AS (
  SELECT merchant, count(*) AS pairs, list_sort(list(cents))[(95 * pairs + 99) // 100] AS tolerance_cents,
         list_sort(list(days))[(95 * pairs + 99) // 100] AS date_window
  FROM apart GROUP BY merchant
)
SELECT limits.*, count(*) FILTER (cents <= tolerance_cents AND days <= date_window) AS covered_pairs
FROM limits JOIN apart USING (merchant) GROUP BY ALL

-- The judged pair table of the enclosing payments and postings, separately for each run.
-- uses: first_pass
WITH picks AS (
  SELECT p.run, p.txn_id, l.external_id, l.user_id_l, l.amount_l, l.currency_l, l.posting_date
  FROM first_pass p
  JOIN first_pass l ON p.run = l.run AND p.user_id_p = l.user_id_l AND p.currency_p = l.currency_l
   AND round_even(p.amount_p * 100, 0) = round_even(l.amount_l * 100, 0)
  WHERE p._merge = 'left_only' AND l._merge = 'right_only' AND p.txn_id IS NOT NULL AND l.external_id IS NOT NULL
    AND abs(date_sub('day', p.settled_at, l.posting_date)) <= p.date_window
  QUALIFY 1 = row_number() OVER (
    PARTITION BY p.run, p.txn_id ORDER BY l.external_id, l.posting_date, l.amount_l, l.user_id_l, l.currency_l)
), filled AS (
  SELECT f.* REPLACE (
    coalesce(k.external_id, f.external_id) AS external_id, coalesce(k.user_id_l, f.user_id_l) AS user_id_l,
    coalesce(k.amount_l, f.amount_l) AS amount_l, coalesce(k.currency_l, f.currency_l) AS currency_l,
    coalesce(k.posting_date, f.posting_date) AS posting_date)
  FROM first_pass f LEFT JOIN picks k ON f.run = k.run AND f.txn_id = k.txn_id
)
SELECT * EXCLUDE (amount_tolerance, date_window),
       (txn_id IS NOT NULL AND external_id IS NOT NULL AND currency_p = currency_l
        AND abs(date_sub('day', settled_at, posting_date)) <= date_window
        AND abs(amount_p - amount_l) <= amount_tolerance
        AND dup_flag_p IS NOT TRUE AND dup_flag_l IS NOT TRUE) IS TRUE AS match_flag
FROM filled

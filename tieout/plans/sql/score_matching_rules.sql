-- uses: numbered_records
WITH cases AS (
  SELECT txn_id, entry_id, arg_max(same_payment, (opened_at, review_id)) AS truth
  FROM match_reviews WHERE same_payment IS NOT NULL GROUP BY ALL
), rules AS (
  SELECT *, unnest(['second_pass', 'user_tolerance', 'id_number']) AS rule FROM tolerance_profiles
), accepted AS (
  SELECT DISTINCT profile_name, rule, c.*
  FROM rules, cases c
  JOIN numbered_records p ON p.feed = 'processor' AND p.record_id = c.txn_id
  JOIN numbered_records l ON l.feed = 'ledger' AND l.entry_id = c.entry_id
  WHERE p.currency = l.currency AND abs(date_sub('day', p.event_at, l.event_at)) <= date_window
    AND CASE rule WHEN 'second_pass' THEN p.user_id = l.user_id AND p.cents = l.cents
                  WHEN 'user_tolerance' THEN p.user_id = l.user_id AND abs(p.amount - l.amount) <= amount_tolerance
                  ELSE p.number = l.number AND abs(p.amount - l.amount) <= amount_tolerance END
)
SELECT profile_name, rule, count(*) FILTER (truth) AS true_accepts, count(*) FILTER (NOT truth) AS false_accepts,
       (SELECT count(*) FROM cases WHERE truth) - true_accepts AS missed,
       (SELECT count(*) FROM cases WHERE NOT truth) - false_accepts AS true_rejects,
       true_accepts / nullif(true_accepts + false_accepts, 0) AS precision_rate,
       true_accepts / nullif((SELECT count(*) FROM cases WHERE truth), 0) AS recall_rate
FROM rules LEFT JOIN accepted USING (profile_name, rule) GROUP BY profile_name, rule

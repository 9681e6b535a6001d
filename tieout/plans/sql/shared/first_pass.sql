-- The full join by id of the enclosing payments and postings, separately for each run.
SELECT txn_id, p.user_id AS user_id_p, merchant, p.amount AS amount_p, p.currency AS currency_p, created_at,
       settled_at, p.status AS status_p, dup_flag_p,
       entry_id, external_id, l.user_id AS user_id_l, l.amount AS amount_l, l.currency AS currency_l, posting_date,
       account, l.status AS status_l, dup_flag_l,
       CASE WHEN l.run IS NULL THEN 'left_only' WHEN p.run IS NULL THEN 'right_only' ELSE 'both' END AS _merge,
       coalesce(p.run, l.run) AS run, amount_tolerance, date_window
FROM (SELECT *, count(*) OVER (PARTITION BY run, txn_id) > 1 AS dup_flag_p FROM payments) p
FULL JOIN (SELECT *, count(*) OVER (PARTITION BY run, external_id) > 1 AS dup_flag_l FROM postings) l
  ON p.run = l.run AND txn_id = external_id

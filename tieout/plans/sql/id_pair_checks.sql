-- uses: id_pairs
SELECT txn_id, entry_id, external_id, _merge, abs(date_sub('day', settled_at, posting_date)) AS day_gap,
       amount_l - amount_p AS amount_diff, (currency_p = currency_l) IS TRUE AS currency_ok,
       (day_gap <= 2) IS TRUE AS date_ok, (abs(amount_diff) <= 0.05::DOUBLE) IS TRUE AS amount_ok
FROM id_pairs

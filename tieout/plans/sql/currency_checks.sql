-- uses: id_pairs
SELECT txn_id, currency_p, currency_l, (currency_p = currency_l) IS TRUE AS currency_ok
FROM id_pairs WHERE _merge = 'both'

-- uses: id_pairs
SELECT txn_id, amount_p, amount_l, (abs(amount_p - amount_l) <= 0.05::DOUBLE) IS TRUE AS amount_ok
FROM id_pairs WHERE _merge = 'both'

-- The pairs from which posting lags are learned, and on which they are tried.
-- uses: id_pairs
SELECT txn_id, settled_at, (epoch_us(posting_date) - epoch_us(settled_at)) / 3600000000 AS lag_hours
FROM id_pairs
WHERE _merge = 'both' AND NOT dup_flag_p AND NOT dup_flag_l AND abs(date_sub('day', settled_at, posting_date)) <= 30

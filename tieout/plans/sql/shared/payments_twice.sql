-- uses: stored_payments
SELECT * REPLACE (unnest(['before', 'after']) AS run) FROM stored_payments

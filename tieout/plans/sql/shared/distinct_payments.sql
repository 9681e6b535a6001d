-- uses: stored_payments
SELECT DISTINCT * EXCLUDE (received_at) FROM stored_payments

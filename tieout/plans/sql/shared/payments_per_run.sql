-- The payments that each of the enclosing runs knows, with that run's tolerances.
-- uses: stored_payments
SELECT p.* REPLACE (r.run AS run, r.amount_tolerance AS amount_tolerance, r.date_window AS date_window)
FROM stored_payments p JOIN runs r ON received_at < known_until

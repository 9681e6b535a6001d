-- uses: stored_payments
SELECT p.* REPLACE (coalesce(t.amount_tolerance, p.amount_tolerance) AS amount_tolerance,
                    coalesce(t.date_window, p.date_window) AS date_window)
FROM stored_payments p LEFT JOIN merchant_terms USING (merchant) LEFT JOIN tolerance_profiles t USING (profile_name)

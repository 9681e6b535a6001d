-- uses: residuals
SELECT feed, record_id, user_id, amount, cents, currency, event_at FROM residuals

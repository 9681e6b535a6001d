-- uses: records
SELECT date_trunc('month', received_at)::DATE AS run, 0.05::DOUBLE AS amount_tolerance, 2 AS date_window,
       run + INTERVAL 1 MONTH AS known_until,
       count(*) FILTER (feed = 'processor') AS new_payments, count(*) FILTER (feed = 'ledger') AS new_postings
FROM records GROUP BY 1

-- uses: stored_postings
SELECT posting_date::DATE AS posting_day, account, currency, count(*) AS postings,
       coalesce(sum(cents), 0)::BIGINT AS cents,
       count(*) FILTER (received_at >= posting_date + INTERVAL 72 HOURS) AS late_postings,
       max(received_at) AS last_received_at
FROM stored_postings GROUP BY ALL

-- uses: load_processor_csv
SELECT file_name, currency, count(*) AS records, coalesce(sum(round_even(amount * 100, 0)::BIGINT), 0)::BIGINT AS cents,
       min(settled_at) AS first_settled_at, max(settled_at) AS last_settled_at
FROM load_processor_csv GROUP BY ALL

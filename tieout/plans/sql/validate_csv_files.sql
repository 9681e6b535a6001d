-- uses: csv_lines
SELECT feed, file_name, missing_columns = '' AS accepted, missing_columns, count(outcome) AS records,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'broken_quoting') AS broken_quoting,
       count(*) FILTER (outcome = 'too_many_fields') AS too_many_fields,
       count(*) FILTER (outcome = 'loaded') AS loaded,
       count(*) FILTER (outcome = 'loaded' AND len(fields) < len(header)) AS short_records
FROM csv_lines GROUP BY ALL

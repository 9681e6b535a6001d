-- uses: csv_lines
WITH files AS (
  SELECT feed, file_name, count(*) AS records, count(*) FILTER (first_file < file_name) AS seen_before,
         list_sort(list(line_text)) AS content
  FROM (SELECT *, min(file_name) OVER (PARTITION BY feed, line_text) AS first_file
        FROM csv_lines WHERE outcome IS NOT NULL)
  GROUP BY ALL
)
SELECT * EXCLUDE (content), nullif(min(file_name) OVER (PARTITION BY feed, content), file_name) AS same_as FROM files

-- Every delivered line with its fields, its file's header, and what becomes of it.
WITH lines AS (
  SELECT 'processor' AS feed, ['amount', 'currency', 'settled_at', 'txn_id', 'user_id'] AS required, *
  FROM processor_csv_lines
  UNION ALL
  SELECT 'ledger', ['amount', 'currency', 'external_id', 'posting_date', 'user_id'], * FROM ledger_csv_lines
), split AS (
  SELECT *, if(line_no = 1 AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS text,
         CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
  FROM lines
)
SELECT s.feed, s.file_name, s.line_no, s.line_text, s.fields, coalesce(h.fields, []) AS header,
       coalesce(array_to_string(
         [name FOR name IN s.required IF NOT list_contains(coalesce(h.fields, []), name)], ','), '') AS missing_columns,
       CASE WHEN s.line_no <= 1 OR s.line_text = '' THEN NULL
            WHEN missing_columns != '' THEN 'rejected'
            WHEN s.fields IS NULL THEN 'broken_quoting'
            WHEN len(s.fields) > len(h.fields) THEN 'too_many_fields'
            ELSE 'loaded' END AS outcome
FROM split s LEFT JOIN split h ON s.feed = h.feed AND s.file_name = h.file_name AND h.line_no = 1

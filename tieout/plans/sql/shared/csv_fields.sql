-- Every field of every loaded record, read as text, as an amount and as an ISO time.
-- uses: csv_lines
WITH named AS (
  SELECT feed, file_name, line_no, column_name, fields[list_position(header, column_name)] AS field
  FROM (SELECT *, unnest(list_distinct(header)) AS column_name FROM csv_lines WHERE outcome = 'loaded')
), trimmed AS (
  SELECT *, CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN field END AS text,
         trim(field, ' ') AS bare
  FROM named
)
SELECT feed, file_name, line_no, column_name, text, bare,
       CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(bare AS DOUBLE))
            THEN TRY_CAST(bare AS DOUBLE) END AS number,
       CASE WHEN bare >= '0001' AND regexp_full_match(
              bare, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?)?')
            THEN TRY_CAST(regexp_extract(bare, '^.{10}(.{9}(\.\d{1,6})?)?') AS TIMESTAMP) END AS moment
FROM trimmed

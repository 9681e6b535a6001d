-- uses: csv_fields
SELECT feed, file_name, line_no, column_name, CASE WHEN year(found.at) >= 1 THEN found.format END AS date_format,
       CASE WHEN year(found.at) >= 1 THEN found.at END AS parsed_at
FROM (
  SELECT *, CASE
    WHEN regexp_full_match(bare, '\d\d/\d\d/\d{4}') THEN {'format': 'MM/dd/yyyy', 'at': try_strptime(bare, '%m/%d/%Y')}
    WHEN regexp_full_match(bare, '\d\d\.\d\d\.\d{4}')
      THEN {'format': 'dd.MM.yyyy', 'at': try_strptime(bare, '%d.%m.%Y')}
    WHEN regexp_full_match(bare, '\d{8}') THEN {'format': 'yyyyMMdd', 'at': try_strptime(bare, '%Y%m%d')}
    ELSE {'format': 'iso', 'at': moment} END AS found
  FROM csv_fields WHERE regexp_matches(lower(column_name), 'date|created|settled|posting'))

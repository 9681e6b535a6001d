-- Every loaded record with maps of its texts and of its times in any named format. Its extra columns travel
-- through the pairing inside its status, which the second pass does not copy either.
-- uses: csv_records, parse_named_date_formats
SELECT feed, f, times,
       struct_pack(own := f['status'].text, mandate_id := f['mandate_id'].text, memo := f['memo'].text) AS status,
       f['user_id'].text AS user_id, f['amount'].number AS amount, f['currency'].text AS currency, '' AS run
FROM csv_records
JOIN (SELECT feed, file_name, line_no, map_from_entries(list((column_name, parsed_at))) AS times
      FROM parse_named_date_formats GROUP BY ALL) USING (feed, file_name, line_no)

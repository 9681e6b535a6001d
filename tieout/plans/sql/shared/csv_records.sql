-- Every loaded record with a map from column name to the readings of its field.
-- uses: csv_fields
SELECT feed, file_name, line_no, map_from_entries(list((column_name, struct_pack(text, number, moment)))) AS f
FROM csv_fields GROUP BY ALL

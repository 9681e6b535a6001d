-- uses: typed_exceptions
SELECT exception_type,
       (row_number() OVER (PARTITION BY exception_type ORDER BY md5('42:' || item_id)[:8], item_id))::INT
         AS sample_rank,
       item_id, count(*) OVER (PARTITION BY exception_type) AS population
FROM (SELECT DISTINCT exception_type, item_id FROM typed_exceptions WHERE item_id IS NOT NULL)
QUALIFY sample_rank <= 25

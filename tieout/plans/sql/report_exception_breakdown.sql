-- uses: summary_documents
SELECT run_id, entry.key AS exception_type,
       CASE WHEN json_type(entry.value) LIKE '%BIGINT' THEN TRY_CAST(entry.value AS BIGINT) END AS count
FROM (SELECT run_id, unnest(map_entries((doc -> 'exceptions_by_type')::MAP(VARCHAR, JSON))) AS entry
      FROM summary_documents WHERE json_type(doc, 'exceptions_by_type') = 'OBJECT')
QUALIFY sum(count) OVER (PARTITION BY run_id) > 0

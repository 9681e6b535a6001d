-- uses: summary_documents, report_exception_breakdown
SELECT run_id, book, doc IS NOT NULL AS readable, whole[1] AS total_processor_rows, whole[2] AS total_ledger_rows,
       whole[3] AS matched_rows,
       CASE WHEN json_type(doc, 'match_rate_pct') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc -> 'match_rate_pct' AS DOUBLE) END AS match_rate_pct,
       whole[4] AS exceptions_rows, run_id IN (SELECT run_id FROM report_exception_breakdown) AS has_breakdown
FROM (
  SELECT *, [CASE WHEN json_type(figure) LIKE '%BIGINT' THEN TRY_CAST(figure AS BIGINT) END FOR figure IN json_extract(
    doc, ['total_processor_rows', 'total_ledger_rows', 'matched_rows', 'exceptions_rows'])] AS whole
  FROM summary_documents)

-- uses: typed_exceptions
SELECT exception_type, count(*) AS count, count(*) FILTER (exception_type = exception_reasons) AS sole_reason_rows
FROM typed_exceptions GROUP BY ALL

-- uses: explained_exceptions
SELECT exception_reasons, count(*) AS n FROM explained_exceptions
GROUP BY ALL ORDER BY n DESC, exception_reasons LIMIT 5

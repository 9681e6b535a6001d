-- uses: exception_pairs
SELECT * FROM exception_pairs WHERE external_id IS NULL

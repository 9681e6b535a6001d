-- uses: stored_postings
SELECT DISTINCT * EXCLUDE (received_at) FROM stored_postings

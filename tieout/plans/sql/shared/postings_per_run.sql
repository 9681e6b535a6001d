-- The postings that each of the enclosing runs knows.
-- uses: stored_postings
SELECT l.* REPLACE (r.run AS run) FROM stored_postings l JOIN runs r ON received_at < known_until

-- The records whose id the other feed does not know.
-- uses: records
SELECT * FROM records r
WHERE record_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM records o WHERE o.record_id = r.record_id AND o.feed != r.feed)

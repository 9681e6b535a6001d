-- uses: explained_pairs
SELECT * FROM explained_pairs WHERE NOT match_flag

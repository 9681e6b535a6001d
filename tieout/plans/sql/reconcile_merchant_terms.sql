-- uses: payments=payments_on_terms, postings=stored_postings, both_passes
SELECT txn_id, entry_id, external_id, merchant, profile_name, _merge, match_flag
FROM both_passes LEFT JOIN (SELECT * FROM merchant_terms JOIN tolerance_profiles USING (profile_name)) USING (merchant)

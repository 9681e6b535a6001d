-- uses: second_pass_picks, heuristic_candidates
SELECT txn_id, external_id, posting_date, amount_l, candidate_ids, count(*) OVER (PARTITION BY external_id) AS claimants
FROM second_pass_picks
JOIN (SELECT txn_id, count(DISTINCT external_id) AS candidate_ids FROM heuristic_candidates GROUP BY ALL) USING (txn_id)

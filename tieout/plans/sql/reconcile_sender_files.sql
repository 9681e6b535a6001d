-- uses: payments=sender_payments, postings=sender_postings, both_passes
SELECT b.* EXCLUDE (run) REPLACE (b.status_p.own AS status_p, b.status_l.own AS status_l),
       b.status_p.mandate_id AS mandate_id_p, b.status_p.memo AS memo_p,
       b.status_l.mandate_id AS mandate_id_l, b.status_l.memo AS memo_l
FROM both_passes b

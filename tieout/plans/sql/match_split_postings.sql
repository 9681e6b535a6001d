-- uses: distinct_payments, distinct_postings
SELECT txn_id, count(*) AS pieces, p.cents AS payment_cents,
       CASE WHEN count(l.cents) = pieces THEN sum(l.cents)::BIGINT END AS posted_cents,
       CASE WHEN count(posting_date) = pieces THEN max(abs(date_sub('day', settled_at, posting_date))) END
         AS max_day_gap,
       (count(*) FILTER (p.currency = l.currency) = pieces AND abs(posted_cents - p.cents) <= 5
        AND max_day_gap <= 2) IS TRUE AS balanced
FROM (SELECT * FROM distinct_payments QUALIFY count(*) OVER (PARTITION BY txn_id) = 1) p
JOIN distinct_postings l ON txn_id = external_id
GROUP BY txn_id, p.cents HAVING pieces > 1

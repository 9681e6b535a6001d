-- uses: explained_exceptions
SELECT currency_p AS currency,
       CASE WHEN abs(l - p) <= 5 THEN 'rounding' WHEN l = -p THEN 'sign_flipped'
            WHEN l = 100 * p OR p = 100 * l THEN 'decimal_shift'
            WHEN abs(l) < abs(p) THEN 'under_posted' ELSE 'over_posted' END AS cause,
       count(*) AS pairs, sum(l - p)::BIGINT AS net_cents, sum(abs(l - p))::BIGINT AS gross_cents,
       max(abs(l - p))::BIGINT AS largest_cents
FROM (SELECT *, round_even(amount_p * 100, 0)::HUGEINT AS p, round_even(amount_l * 100, 0)::HUGEINT AS l
      FROM explained_exceptions)
WHERE contains(exception_reasons, 'amount_out_of_tolerance')
  AND NOT regexp_matches(exception_reasons, 'currency|duplicate')
GROUP BY ALL

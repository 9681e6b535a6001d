-- uses: typed_exceptions
SELECT exception_type, currency,
       (row_number() OVER (PARTITION BY exception_type, currency ORDER BY value_cents DESC, item_id))::INT AS item_rank,
       item_id, value_cents, exception_rows
FROM (SELECT exception_type, currency, item_id, max(abs(round_even(amount * 100, 0)))::BIGINT AS value_cents,
             count(*) AS exception_rows
      FROM typed_exceptions WHERE item_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL GROUP BY ALL)
QUALIFY item_rank <= 20

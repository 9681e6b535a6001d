-- The enclosing pairs with their reasons at the default tolerances.
SELECT * EXCLUDE (paired), concat_ws(';',
  CASE WHEN external_id IS NULL THEN 'missing_in_ledger' END,
  CASE WHEN txn_id IS NULL THEN 'missing_in_processor' END,
  CASE WHEN dup_flag_p THEN 'duplicate_processor' END,
  CASE WHEN dup_flag_l THEN 'duplicate_ledger' END,
  CASE WHEN paired AND (currency_p = currency_l) IS NOT TRUE THEN 'currency_mismatch' END,
  CASE WHEN paired AND (settled_at IS NULL OR posting_date IS NULL) THEN 'invalid_date' END,
  CASE WHEN paired AND abs(date_sub('day', settled_at, posting_date)) > 2 THEN 'date_out_of_window' END,
  CASE WHEN paired AND (amount_p IS NULL OR amount_l IS NULL) THEN 'invalid_amount' END,
  CASE WHEN paired AND abs(amount_p - amount_l) > 0.05::DOUBLE THEN 'amount_out_of_tolerance' END
) AS exception_reasons
FROM (SELECT *, txn_id IS NOT NULL AND external_id IS NOT NULL AS paired FROM pairs)

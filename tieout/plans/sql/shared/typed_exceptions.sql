-- Each exception under each of its labels, with the values of the record that it is about.
-- uses: explained_exceptions
SELECT *, unnest(string_split(exception_reasons, ';')) AS exception_type,
       if(_merge = 'right_only', external_id, txn_id) AS item_id,
       if(_merge = 'right_only', user_id_l, user_id_p) AS user_id,
       if(_merge = 'right_only', amount_l, amount_p) AS amount,
       if(_merge = 'right_only', currency_l, currency_p) AS currency,
       if(_merge = 'right_only', posting_date, settled_at) AS event_at
FROM explained_exceptions

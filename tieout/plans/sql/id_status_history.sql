-- uses: id_states
SELECT record_id, (row_number() OVER arrival)::INT AS version, status, received_at AS valid_from,
       lead(received_at) OVER arrival AS valid_to
FROM (SELECT * FROM id_states
      QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY record_id ORDER BY received_at))
WINDOW arrival AS (PARTITION BY record_id ORDER BY received_at)

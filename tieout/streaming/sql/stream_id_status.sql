-- uses: id_states
SELECT record_id, status, payments, postings, min(received_at) OVER same_id AS first_received_at,
       received_at AS last_received_at
FROM id_states WINDOW same_id AS (PARTITION BY record_id)
QUALIFY received_at = max(received_at) OVER same_id AND status != 'matched'

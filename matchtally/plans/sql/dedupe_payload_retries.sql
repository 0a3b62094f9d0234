-- One row per distinct body with its first and last arrival.
SELECT body, first(payload_id ORDER BY received_at, payload_id) AS first_payload_id, min(received_at) AS first_received_at,
    max(received_at) AS last_received_at, count(*) AS copies, count(DISTINCT payload_id) AS distinct_ids
FROM report_payloads GROUP BY body

-- Report count and time spread per match.
SELECT namespace, match_id, count(*) AS reports, count(DISTINCT user_id) AS players, min(time) AS first_time,
    max(time) AS last_time, CAST(epoch_ms(max(time)) - epoch_ms(min(time)) AS BIGINT) AS spread_ms,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM origin_reports GROUP BY ALL

-- Play sessions per player, split at gaps of more than 60 minutes.
WITH pm AS (
    SELECT namespace, user_id, match_id, min(time) AS time, coalesce(bool_or(result = 'win'), false) AS won
    FROM processed_records WHERE measure_name = 'user_result' GROUP BY ALL
), o AS (
    SELECT *, CASE WHEN lag(time) OVER w IS NULL OR time > lag(time) OVER w + INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS st
    FROM pm WINDOW w AS (PARTITION BY namespace, user_id ORDER BY time, match_id)
), s AS (SELECT *, sum(st) OVER (PARTITION BY namespace, user_id ORDER BY time, match_id ROWS UNBOUNDED PRECEDING) AS session_no FROM o)
SELECT namespace, user_id, CAST(session_no AS INTEGER) AS session_no, min(time) AS session_start, max(time) AS session_end,
    count(*) AS matches, count(*) FILTER (WHERE won) AS wins
FROM s GROUP BY ALL

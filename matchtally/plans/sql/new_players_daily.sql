-- Active and new players per namespace and day.
WITH u AS (SELECT DISTINCT namespace, user_id, CAST(time AS DATE) AS day FROM processed_records WHERE measure_name = 'user_result'),
f AS (SELECT namespace, user_id, min(day) AS first_day FROM u GROUP BY ALL)
SELECT u.namespace, u.day, count(*) AS active_players, count(*) FILTER (WHERE u.day = f.first_day) AS new_players
FROM u JOIN f USING (namespace, user_id) GROUP BY ALL

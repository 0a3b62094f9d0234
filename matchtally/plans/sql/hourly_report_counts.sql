-- Traffic per namespace and hour of event time.
SELECT namespace, date_trunc('hour', time) AS hour, count(*) AS reports, count(DISTINCT user_id) AS players,
    count(DISTINCT match_id) AS matches
FROM origin_reports GROUP BY ALL

-- Reports per namespace and hour of event time over the whole stream.
SELECT namespace, date_trunc('hour', time) AS hour, count(*) AS reports FROM origin_reports GROUP BY ALL

-- Late and future-dated reports per namespace and day of event time.
SELECT namespace, CAST(time AS DATE) AS day, count(*) AS reports,
    count(*) FILTER (WHERE received_at >= time + INTERVAL 30 MINUTE) AS late_reports,
    count(*) FILTER (WHERE time > received_at) AS future_reports,
    count(*) FILTER (WHERE received_at >= time + INTERVAL 30 MINUTE) / count(*) AS late_share
FROM origin_reports WHERE namespace IN ('default', 'default_free') GROUP BY ALL

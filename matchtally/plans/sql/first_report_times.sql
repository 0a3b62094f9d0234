-- Earliest time and report count per match, whole table.
SELECT namespace, match_id, min(time) AS first_time, count(*) AS reports
FROM origin_reports WHERE namespace IN ('default', 'default_free') GROUP BY ALL

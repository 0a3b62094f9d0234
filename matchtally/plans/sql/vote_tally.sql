-- Reports and players behind each claim of each match, whole table.
SELECT namespace, match_id, winner, count(*) AS reports, count(DISTINCT user_id) AS players, count(*) >= 5 AS meets_quorum
FROM origin_reports WHERE namespace IN ('default', 'default_free') GROUP BY ALL

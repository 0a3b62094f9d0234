-- Verdict over all rows against the verdict over rows that arrived within 30 minutes of their time.
WITH w AS (
    SELECT *, received_at >= time + INTERVAL 30 MINUTE AS late FROM origin_reports
    WHERE namespace IN ('default', 'default_free')
), v_all AS (
    SELECT namespace, match_id, winner FROM (
        SELECT *, row_number() OVER (PARTITION BY namespace, match_id ORDER BY cnt DESC,
            CASE winner WHEN 'first' THEN 3 WHEN 'second' THEN 2 WHEN 'invalid' THEN 1 ELSE 0 END DESC, winner DESC) AS rn
        FROM (SELECT namespace, match_id, winner, count(*) AS cnt FROM w GROUP BY ALL) WHERE cnt >= 5)
    WHERE rn = 1 AND winner <> 'invalid'
), v_on AS (
    SELECT namespace, match_id, winner FROM (
        SELECT *, row_number() OVER (PARTITION BY namespace, match_id ORDER BY cnt DESC,
            CASE winner WHEN 'first' THEN 3 WHEN 'second' THEN 2 WHEN 'invalid' THEN 1 ELSE 0 END DESC, winner DESC) AS rn
        FROM (SELECT namespace, match_id, winner, count(*) AS cnt FROM w WHERE NOT late GROUP BY ALL) WHERE cnt >= 5)
    WHERE rn = 1 AND winner <> 'invalid'
), m AS (SELECT namespace, match_id, count(*) FILTER (WHERE late) AS late_reports FROM w GROUP BY ALL)
SELECT m.namespace, m.match_id, a.winner AS verdict_all, o.winner AS verdict_on_time, m.late_reports
FROM m LEFT JOIN v_all a USING (namespace, match_id) LEFT JOIN v_on o USING (namespace, match_id)
WHERE a.winner IS DISTINCT FROM o.winner

-- Verdicts: claims with at least 5 rows compete; most rows wins, ties first, second, invalid.
WITH w AS (SELECT * FROM origin_reports WHERE namespace IN ('default', 'default_free')),
claims AS (SELECT namespace, match_id, winner, count(*) AS cnt FROM w GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY namespace, match_id ORDER BY cnt DESC,
        CASE winner WHEN 'first' THEN 3 WHEN 'second' THEN 2 WHEN 'invalid' THEN 1 ELSE 0 END DESC, winner DESC) AS rn
    FROM claims WHERE cnt >= 5
), verdict AS (SELECT namespace, match_id, winner FROM ranked WHERE rn = 1 AND winner <> 'invalid'),
first_time AS (SELECT namespace, match_id, min(time) AS time FROM w GROUP BY ALL)
SELECT w.namespace, w.user_id, count(*) AS reports, count(DISTINCT w.match_id) AS matches,
    count(*) FILTER (WHERE w.winner IS DISTINCT FROM v.winner) AS dissents,
    count(*) FILTER (WHERE w.winner IS DISTINCT FROM v.winner) / count(*) AS dissent_share
FROM w JOIN verdict v USING (namespace, match_id) GROUP BY ALL

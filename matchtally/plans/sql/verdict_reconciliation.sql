-- Verdicts: claims with at least 5 rows compete; most rows wins, ties first, second, invalid.
WITH w AS (SELECT * FROM origin_reports WHERE namespace IN ('default', 'default_free')),
claims AS (SELECT namespace, match_id, winner, count(*) AS cnt FROM w GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY namespace, match_id ORDER BY cnt DESC,
        CASE winner WHEN 'first' THEN 3 WHEN 'second' THEN 2 WHEN 'invalid' THEN 1 ELSE 0 END DESC, winner DESC) AS rn
    FROM claims WHERE cnt >= 5
), verdict AS (SELECT namespace, match_id, winner FROM ranked WHERE rn = 1 AND winner <> 'invalid'),
first_time AS (SELECT namespace, match_id, min(time) AS time FROM w GROUP BY ALL),
s AS (
    SELECT namespace, match_id, winner AS stored_winner FROM (
        SELECT *, row_number() OVER (PARTITION BY namespace, match_id ORDER BY time, winner) AS rn
        FROM processed_records WHERE measure_name = 'match_result') WHERE rn = 1
)
SELECT coalesce(s.namespace, v.namespace) AS namespace, coalesce(s.match_id, v.match_id) AS match_id,
    s.stored_winner, v.winner AS recomputed_winner,
    CASE WHEN s.match_id IS NOT NULL AND v.match_id IS NOT NULL AND s.stored_winner IS NOT DISTINCT FROM v.winner THEN 'agree'
         WHEN s.match_id IS NOT NULL AND v.match_id IS NOT NULL THEN 'differ'
         WHEN s.match_id IS NOT NULL THEN 'only_stored' ELSE 'only_recomputed' END AS status
FROM s FULL OUTER JOIN verdict v ON s.namespace = v.namespace AND s.match_id = v.match_id

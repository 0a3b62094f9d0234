-- Overview per namespace and day of a match's first report.
WITH claims AS (SELECT namespace, match_id, winner, count(*) AS cnt FROM origin_reports GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY namespace, match_id ORDER BY cnt DESC,
        CASE winner WHEN 'first' THEN 3 WHEN 'second' THEN 2 WHEN 'invalid' THEN 1 ELSE 0 END DESC, winner DESC) AS rn
    FROM claims WHERE cnt >= 5
), m AS (SELECT namespace, match_id, CAST(min(time) AS DATE) AS day FROM origin_reports GROUP BY ALL),
st AS (
    SELECT m.*, CASE WHEN m.namespace NOT IN ('default', 'default_free') THEN 'not_processed'
        WHEN r.winner IS NULL THEN 'no_quorum' WHEN r.winner = 'invalid' THEN 'vetoed' ELSE 'settled' END AS status
    FROM m LEFT JOIN ranked r ON r.namespace = m.namespace AND r.match_id = m.match_id AND r.rn = 1
), p AS (
    SELECT m.namespace, m.day, count(DISTINCT o.user_id) AS players
    FROM origin_reports o JOIN m USING (namespace, match_id) GROUP BY ALL
)
SELECT st.namespace, st.day, count(*) AS matches, count(*) FILTER (WHERE status = 'settled') AS settled_matches,
    count(*) FILTER (WHERE status = 'vetoed') AS vetoed, any_value(p.players) AS players,
    count(*) FILTER (WHERE status = 'settled') / count(*) AS settled_share
FROM st LEFT JOIN p ON st.namespace = p.namespace AND st.day = p.day GROUP BY st.namespace, st.day

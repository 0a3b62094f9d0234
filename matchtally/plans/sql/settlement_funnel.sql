-- Status of every match of the whole origin table.
WITH claims AS (SELECT namespace, match_id, winner, count(*) AS cnt FROM origin_reports GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY namespace, match_id ORDER BY cnt DESC,
        CASE winner WHEN 'first' THEN 3 WHEN 'second' THEN 2 WHEN 'invalid' THEN 1 ELSE 0 END DESC, winner DESC) AS rn
    FROM claims WHERE cnt >= 5
), m AS (
    SELECT namespace, match_id, min(time) AS time, count(*) AS reports, count(DISTINCT user_id) AS players
    FROM origin_reports GROUP BY ALL
), top AS (SELECT namespace, match_id, max(cnt) AS top_claim_reports FROM claims GROUP BY ALL),
st AS (
    SELECT m.*, t.top_claim_reports,
        CASE WHEN m.namespace NOT IN ('default', 'default_free') THEN 'not_processed'
             WHEN r.winner IS NULL THEN 'no_quorum' WHEN r.winner = 'invalid' THEN 'vetoed' ELSE 'settled' END AS status
    FROM m JOIN top t USING (namespace, match_id)
    LEFT JOIN ranked r ON r.namespace = m.namespace AND r.match_id = m.match_id AND r.rn = 1
)
SELECT namespace, CAST(time AS DATE) AS day, CAST(sum(reports) AS BIGINT) AS reports, count(*) AS matches,
    count(*) FILTER (WHERE status = 'settled') AS settled, count(*) FILTER (WHERE status = 'no_quorum') AS no_quorum,
    count(*) FILTER (WHERE status = 'vetoed') AS vetoed, count(*) FILTER (WHERE status = 'not_processed') AS not_processed
FROM st GROUP BY ALL

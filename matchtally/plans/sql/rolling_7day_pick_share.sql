-- Pick share over the seven days ending each day, both window ends included.
WITH u AS (SELECT * FROM processed_records WHERE measure_name = 'user_result'),
days AS (
    SELECT DISTINCT unnest(CASE WHEN time = date_trunc('day', time) THEN [CAST(time AS DATE), CAST(time AS DATE) - 1]
                                ELSE [CAST(time AS DATE)] END) AS day FROM u
), p AS (
    SELECT d.day, u.namespace, u.pokemon, count(DISTINCT u.match_id) AS picked_matches
    FROM days d JOIN u ON u.time >= CAST(d.day - 6 AS TIMESTAMPTZ) AND u.time <= CAST(d.day + 1 AS TIMESTAMPTZ)
    WHERE u.pokemon IS NOT NULL GROUP BY ALL
), m AS (
    SELECT d.day, r.namespace, count(DISTINCT r.match_id) AS matches
    FROM days d JOIN processed_records r ON r.measure_name = 'match_result'
      AND r.time >= CAST(d.day - 6 AS TIMESTAMPTZ) AND r.time <= CAST(d.day + 1 AS TIMESTAMPTZ)
    GROUP BY ALL
)
SELECT p.namespace, p.pokemon, p.day, p.picked_matches, CAST(coalesce(m.matches, 0) AS BIGINT) AS matches,
    CASE WHEN coalesce(m.matches, 0) <> 0 THEN p.picked_matches / m.matches END AS pick_share
FROM p LEFT JOIN m ON p.namespace = m.namespace AND p.day = m.day

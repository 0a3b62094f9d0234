-- Verdicts: claims with at least 5 rows compete; most rows wins, ties first, second, invalid.
WITH w AS (SELECT * FROM origin_reports WHERE namespace IN ('default', 'default_free')),
claims AS (SELECT namespace, match_id, winner, count(*) AS cnt FROM w GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY namespace, match_id ORDER BY cnt DESC,
        CASE winner WHEN 'first' THEN 3 WHEN 'second' THEN 2 WHEN 'invalid' THEN 1 ELSE 0 END DESC, winner DESC) AS rn
    FROM claims WHERE cnt >= 5
), verdict AS (SELECT namespace, match_id, winner FROM ranked WHERE rn = 1 AND winner <> 'invalid'),
first_time AS (SELECT namespace, match_id, min(time) AS time FROM w GROUP BY ALL),
bans AS (
    SELECT DISTINCT namespace, match_id, CASE WHEN is_first_pick THEN 'first' ELSE 'second' END AS pick_order,
        banned_pokemon_0 AS banned_pokemon
    FROM w WHERE banned_pokemon_0 != 'empty'
)
SELECT v.namespace, v.match_id, f.time, 'match_result' AS measure_name, NULL::VARCHAR AS user_id,
    NULL::VARCHAR AS ban_key, v.winner, NULL::VARCHAR AS pick_order, NULL::VARCHAR AS result,
    NULL::VARCHAR AS pokemon, NULL::VARCHAR AS move1, NULL::VARCHAR AS move2, NULL::BIGINT AS rate,
    NULL::VARCHAR AS banned_pokemon
FROM verdict v JOIN first_time f USING (namespace, match_id)
UNION ALL
SELECT w.namespace, w.match_id, w.time, 'user_result', w.user_id, NULL, NULL,
    CASE WHEN w.is_first_pick THEN 'first' ELSE 'second' END,
    CASE WHEN (CASE WHEN w.is_first_pick THEN 'first' ELSE 'second' END) = v.winner THEN 'win' ELSE 'lose' END,
    w.pokemon, w.move1, w.move2, w.rate, NULL
FROM verdict v JOIN w USING (namespace, match_id)
UNION ALL
SELECT v.namespace, v.match_id, f.time, 'ban_result', NULL, b.pick_order || b.banned_pokemon, NULL, b.pick_order,
    NULL, NULL, NULL, NULL, NULL, b.banned_pokemon
FROM verdict v JOIN first_time f USING (namespace, match_id)
LEFT JOIN bans b ON v.namespace = b.namespace AND v.match_id = b.match_id

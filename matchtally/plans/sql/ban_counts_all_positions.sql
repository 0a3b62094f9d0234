-- Verdicts: claims with at least 5 rows compete; most rows wins, ties first, second, invalid.
WITH w AS (SELECT * FROM origin_reports WHERE namespace IN ('default', 'default_free')),
claims AS (SELECT namespace, match_id, winner, count(*) AS cnt FROM w GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY namespace, match_id ORDER BY cnt DESC,
        CASE winner WHEN 'first' THEN 3 WHEN 'second' THEN 2 WHEN 'invalid' THEN 1 ELSE 0 END DESC, winner DESC) AS rn
    FROM claims WHERE cnt >= 5
), verdict AS (SELECT namespace, match_id, winner FROM ranked WHERE rn = 1 AND winner <> 'invalid'),
first_time AS (SELECT namespace, match_id, min(time) AS time FROM w GROUP BY ALL),
b AS (
    SELECT namespace, match_id, CASE WHEN is_first_pick THEN 'first' ELSE 'second' END AS side, unnest([banned_pokemon_0, banned_pokemon_1, banned_pokemon_2]) AS pokemon
    FROM w
)
SELECT b.namespace, CAST(f.time AS DATE) AS day, b.pokemon,
    count(DISTINCT b.match_id) FILTER (WHERE side = 'first') AS first_side_bans,
    count(DISTINCT b.match_id) FILTER (WHERE side = 'second') AS second_side_bans,
    count(DISTINCT b.match_id) AS any_side_bans
FROM b JOIN verdict v USING (namespace, match_id) JOIN first_time f USING (namespace, match_id)
WHERE b.pokemon IS NOT NULL AND b.pokemon <> 'empty'
GROUP BY ALL

-- Pair counters of the last day with settled matches, numbered in stored order.
WITH p AS (
WITH d AS (
    SELECT max(CAST(time AS DATE)) AS day FROM processed_records WHERE measure_name = 'match_result'
), t1 AS (
    SELECT p.namespace, p.match_id, p.pick_order, p.pokemon, p.result FROM processed_records p, d
    WHERE p.measure_name = 'user_result'
      AND p.time >= CAST(d.day AS TIMESTAMPTZ) AND p.time <= CAST(d.day AS TIMESTAMPTZ) + INTERVAL 1 DAY
), allies AS (
    SELECT a.namespace, a.pokemon, b.pokemon AS pokemon2, a.match_id, a.result
    FROM t1 a JOIN t1 b ON a.namespace = b.namespace AND a.match_id = b.match_id AND a.pick_order = b.pick_order
    WHERE a.pokemon != b.pokemon
), enemies AS (
    SELECT a.namespace, a.pokemon, b.pokemon AS pokemon2, a.match_id, a.result
    FROM t1 a JOIN t1 b ON a.namespace = b.namespace AND a.match_id = b.match_id AND a.pick_order != b.pick_order
    WHERE a.pokemon != b.pokemon
), base AS (SELECT namespace, pokemon, pokemon2 FROM allies UNION SELECT namespace, pokemon, pokemon2 FROM enemies),
am AS (SELECT namespace, pokemon, pokemon2, count(DISTINCT match_id) c FROM allies GROUP BY ALL),
aw AS (SELECT namespace, pokemon, pokemon2, count(DISTINCT match_id) c FROM allies WHERE result = 'win' GROUP BY ALL),
em AS (SELECT namespace, pokemon, pokemon2, count(DISTINCT match_id) c FROM enemies GROUP BY ALL),
ew AS (SELECT namespace, pokemon, pokemon2, count(DISTINCT match_id) c FROM enemies WHERE result = 'win' GROUP BY ALL)
SELECT base.namespace, base.pokemon, base.pokemon2, CAST(d.day AS TIMESTAMPTZ) AS time,
    'aggregate_by_pokemon_combination' AS measure_name,
    CAST(coalesce(aw.c, 0) AS BIGINT) AS ally_win_total, CAST(coalesce(am.c, 0) AS BIGINT) AS ally_match_total,
    CAST(coalesce(ew.c, 0) AS BIGINT) AS enemy_win_total, CAST(coalesce(em.c, 0) AS BIGINT) AS enemy_match_total
FROM base CROSS JOIN d
LEFT JOIN am ON base.namespace = am.namespace AND base.pokemon = am.pokemon AND base.pokemon2 = am.pokemon2
LEFT JOIN aw ON base.namespace = aw.namespace AND base.pokemon = aw.pokemon AND base.pokemon2 = aw.pokemon2
LEFT JOIN em ON base.namespace = em.namespace AND base.pokemon = em.pokemon AND base.pokemon2 = em.pokemon2
LEFT JOIN ew ON base.namespace = ew.namespace AND base.pokemon = ew.pokemon AND base.pokemon2 = ew.pokemon2
WHERE coalesce(am.c, 0) > 0 OR coalesce(em.c, 0) > 0
)
SELECT row_number() OVER (ORDER BY namespace, pokemon, ally_match_total + enemy_match_total DESC, pokemon2) AS position, *
FROM p

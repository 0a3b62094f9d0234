-- Daily ally and enemy counters per ordered character pair for the last day with settled matches:
-- every player row meets the others of its match once, and the sides tell allies from enemies.
WITH last AS (
    SELECT date_trunc('day', max(time)) AS day FROM processed_records WHERE measure_name = 'match_result'
), players AS (
    SELECT r.* FROM processed_records r JOIN last ON r.time BETWEEN last.day AND last.day + INTERVAL 1 DAY
    WHERE r.measure_name = 'user_result' AND r.pick_order IS NOT NULL
)
SELECT me.namespace, me.pokemon, other.pokemon AS pokemon2, (SELECT CAST(day AS TIMESTAMPTZ) FROM last) AS time,
    'aggregate_by_pokemon_combination' AS measure_name,
    count(DISTINCT me.match_id) FILTER (me.pick_order = other.pick_order AND me.result = 'win') AS ally_win_total,
    count(DISTINCT me.match_id) FILTER (me.pick_order = other.pick_order) AS ally_match_total,
    count(DISTINCT me.match_id) FILTER (me.pick_order != other.pick_order AND me.result = 'win') AS enemy_win_total,
    count(DISTINCT me.match_id) FILTER (me.pick_order != other.pick_order) AS enemy_match_total
FROM players me JOIN players other ON me.namespace = other.namespace AND me.match_id = other.match_id AND me.pokemon != other.pokemon
GROUP BY me.namespace, me.pokemon, other.pokemon

-- Daily counters per character and move pair for the last day with settled matches: one pass over
-- the day's player rows. Reports without moves keep their row, with zero counters.
WITH last AS (
    SELECT date_trunc('day', max(time)) AS day FROM processed_records WHERE measure_name = 'match_result'
), today AS (
    SELECT r.*, r.pokemon IS NOT NULL AND r.move1 IS NOT NULL AND r.move2 IS NOT NULL AS told
    FROM processed_records r JOIN last ON r.time BETWEEN last.day AND last.day + INTERVAL 1 DAY
), settled AS (
    SELECT namespace, count(DISTINCT match_id) AS n FROM today WHERE measure_name = 'match_result' GROUP BY namespace
)
SELECT namespace, pokemon, move1, move2, (SELECT CAST(day AS TIMESTAMPTZ) FROM last) AS time, 'aggregate_by_pokemon_move' AS measure_name,
    count(DISTINCT match_id) FILTER (told AND pick_order = 'first') AS first_picked,
    count(DISTINCT match_id) FILTER (told AND pick_order = 'second') AS second_picked,
    count(DISTINCT match_id) FILTER (told AND pick_order = 'first' AND result = 'win') AS first_picked_win,
    count(DISTINCT match_id) FILTER (told AND pick_order = 'second' AND result = 'win') AS second_picked_win,
    CAST(coalesce(any_value(settled.n), 0) AS BIGINT) AS match_total
FROM today LEFT JOIN settled USING (namespace)
WHERE measure_name = 'user_result'
GROUP BY namespace, pokemon, move1, move2

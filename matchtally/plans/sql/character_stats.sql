-- Daily character counters for the last day with settled matches: picks and bans become one list of
-- events, which a single grouping counts. Characters that were only banned have no row.
WITH last AS (
    SELECT date_trunc('day', max(time)) AS day FROM processed_records WHERE measure_name = 'match_result'
), today AS (
    SELECT r.* FROM processed_records r JOIN last ON r.time BETWEEN last.day AND last.day + INTERVAL 1 DAY
), settled AS (
    SELECT namespace, count(DISTINCT match_id) AS n FROM today WHERE measure_name = 'match_result' GROUP BY namespace
), events AS (
    SELECT namespace, pokemon, if(pokemon IS NULL, NULL, match_id) AS match_id, 'pick' AS kind, pick_order AS side, result = 'win' AS won
    FROM today WHERE measure_name = 'user_result'
    UNION ALL
    SELECT ban.namespace, ban.banned_pokemon, ban.match_id, 'ban', ban.pick_order, ban.pick_order = verdict.winner
    FROM today ban JOIN today verdict USING (namespace, match_id, time)
    WHERE ban.measure_name = 'ban_result' AND verdict.measure_name = 'match_result' AND ban.banned_pokemon IS NOT NULL
)
SELECT namespace, pokemon, (SELECT CAST(day AS TIMESTAMPTZ) FROM last) AS time, 'aggregate_by_pokemon' AS measure_name,
    count(DISTINCT match_id) FILTER (kind = 'pick' AND side = 'first') AS first_picked,
    count(DISTINCT match_id) FILTER (kind = 'pick' AND side = 'first' AND won) AS first_picked_win,
    count(DISTINCT match_id) FILTER (kind = 'pick' AND side = 'second') AS second_picked,
    count(DISTINCT match_id) FILTER (kind = 'pick' AND side = 'second' AND won) AS second_picked_win,
    count(DISTINCT match_id) FILTER (kind = 'ban' AND side = 'first') AS first_banned,
    count(DISTINCT match_id) FILTER (kind = 'ban' AND side = 'first' AND won) AS first_banned_win,
    count(DISTINCT match_id) FILTER (kind = 'ban' AND side = 'second') AS second_banned,
    count(DISTINCT match_id) FILTER (kind = 'ban' AND side = 'second' AND won) AS second_banned_win,
    count(DISTINCT match_id) FILTER (kind = 'ban') AS banned,
    CAST(coalesce(any_value(settled.n), 0) AS BIGINT) AS match_total
FROM events LEFT JOIN settled USING (namespace)
GROUP BY namespace, pokemon
HAVING bool_or(kind = 'pick')

-- Character counters over every day with settled matches, each match counted once over the range.
WITH days AS (
    SELECT min(CAST(time AS DATE)) AS first_day, max(CAST(time AS DATE)) AS last_day
    FROM processed_records WHERE measure_name = 'match_result'
), facts AS (
    SELECT p.* FROM processed_records p, days
    WHERE p.time BETWEEN CAST(first_day AS TIMESTAMPTZ) AND CAST(last_day AS TIMESTAMPTZ) + INTERVAL 1 DAY
), settled AS (SELECT * FROM facts WHERE measure_name = 'match_result'),
seen AS (  -- one row per pick or ban of a character
    SELECT namespace, pokemon, match_id, false AS ban, pick_order AS side, result = 'win' AS won
    FROM facts WHERE measure_name = 'user_result'
    UNION ALL
    SELECT f.namespace, f.banned_pokemon, f.match_id, true, f.pick_order, f.pick_order = s.winner
    FROM facts f JOIN settled s USING (namespace, match_id, time)
    WHERE f.measure_name = 'ban_result' AND f.banned_pokemon IS NOT NULL
), counted AS (
    SELECT namespace, pokemon,
        count(DISTINCT match_id) FILTER (NOT ban AND side = 'first' AND pokemon IS NOT NULL) AS first_picked,
        count(DISTINCT match_id) FILTER (NOT ban AND side = 'first' AND won AND pokemon IS NOT NULL) AS first_picked_win,
        count(DISTINCT match_id) FILTER (NOT ban AND side = 'second' AND pokemon IS NOT NULL) AS second_picked,
        count(DISTINCT match_id) FILTER (NOT ban AND side = 'second' AND won AND pokemon IS NOT NULL) AS second_picked_win,
        count(DISTINCT match_id) FILTER (ban AND side = 'first') AS first_banned,
        count(DISTINCT match_id) FILTER (ban AND side = 'first' AND won) AS first_banned_win,
        count(DISTINCT match_id) FILTER (ban AND side = 'second') AS second_banned,
        count(DISTINCT match_id) FILTER (ban AND side = 'second' AND won) AS second_banned_win,
        count(DISTINCT match_id) FILTER (ban) AS banned
    FROM seen GROUP BY namespace, pokemon HAVING bool_or(NOT ban)
)
SELECT namespace, pokemon, CAST(first_day AS TIMESTAMPTZ) AS time, last_day, 'aggregate_by_pokemon' AS measure_name,
    first_picked, first_picked_win, second_picked, second_picked_win,
    first_banned, first_banned_win, second_banned, second_banned_win, banned,
    (SELECT count(DISTINCT match_id) FROM settled WHERE settled.namespace = counted.namespace) AS match_total
FROM counted, days

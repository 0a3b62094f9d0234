-- First bans of every settled match. One grouping per match gathers its reports' claims and bans;
-- the claim held most often by at least 5 reports wins, ties going to first, second, then invalid.
WITH votes AS (
    SELECT namespace, match_id, min(time) AS time,
        [count(*) FILTER (winner = 'first'), count(*) FILTER (winner = 'second'), count(*) FILTER (winner = 'invalid')] AS held,
        list(DISTINCT {side: if(is_first_pick, 'first', 'second'), name: banned_pokemon_0}) FILTER (banned_pokemon_0 != 'empty') AS bans
    FROM origin_reports WHERE namespace IN ('default', 'default_free')
    GROUP BY namespace, match_id
), settled AS (
    SELECT *, unnest(coalesce(bans, [NULL])) AS ban FROM votes
    WHERE list_max(held) >= 5 AND list_position(held, list_max(held)) < 3
)
SELECT namespace, match_id, ban.side || ban.name AS ban_key, time, 'ban_result' AS measure_name,
    ban.side AS pick_order, ban.name AS banned_pokemon
FROM settled

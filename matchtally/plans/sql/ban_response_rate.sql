WITH players AS (
  SELECT DISTINCT namespace, match_id, pick_order AS side, user_id FROM league_records
  WHERE measure_name = 'user_result' AND user_id IS NOT NULL AND pick_order IN ('first', 'second')
), teams AS (
  SELECT namespace, match_id, side, string_agg(user_id, chr(0) ORDER BY user_id) AS team FROM players GROUP BY ALL
), fair AS (
  SELECT namespace, match_id FROM players GROUP BY ALL HAVING count(DISTINCT user_id) = count(*) AND count(DISTINCT side) = 2
), matches AS (
  SELECT namespace, match_id, min(time) AS time FROM league_records WHERE measure_name = 'match_result' GROUP BY ALL
), sides AS (
  SELECT m.*, a.side, a.team, b.side AS other_side, b.team AS other_team
  FROM matches m JOIN fair USING (namespace, match_id) JOIN teams a USING (namespace, match_id) JOIN teams b USING (namespace, match_id)
  WHERE a.side <> b.side
), paired AS (
  SELECT *, lag(match_id) OVER w AS previous, lag(other_side) OVER w AS ban_side FROM sides
  WINDOW w AS (PARTITION BY namespace, team, other_team ORDER BY time, match_id)
), chances AS (
  SELECT DISTINCT p.namespace, p.match_id, p.side, b.banned_pokemon FROM paired p JOIN league_records b
    ON b.measure_name = 'ban_result' AND b.banned_pokemon IS NOT NULL AND b.namespace = p.namespace AND b.match_id = p.previous AND b.pick_order = p.ban_side
)
SELECT c.namespace, c.banned_pokemon, count(*) AS chances, count(*) FILTER (hit) AS picked, count(*) FILTER (hit) / count(*) AS response_rate
FROM (SELECT *, EXISTS (SELECT 1 FROM league_records u WHERE u.measure_name = 'user_result' AND u.namespace = chances.namespace
                        AND u.match_id = chances.match_id AND u.pick_order = chances.side AND u.pokemon = chances.banned_pokemon) AS hit FROM chances) c
GROUP BY ALL

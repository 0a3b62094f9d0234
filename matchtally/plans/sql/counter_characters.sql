-- Five opponents each character most often lost against on the last day with settled matches.
WITH d AS (SELECT max(CAST(time AS DATE)) AS day FROM processed_records WHERE measure_name = 'match_result'),
t1 AS (
    SELECT p.namespace, p.match_id, p.pick_order, p.pokemon, p.result FROM processed_records p, d
    WHERE p.measure_name = 'user_result'
      AND p.time >= CAST(d.day AS TIMESTAMPTZ) AND p.time <= CAST(d.day AS TIMESTAMPTZ) + INTERVAL 1 DAY
), pr AS (
    SELECT a.namespace, a.pokemon, b.pokemon AS pokemon2,
        count(DISTINCT CASE WHEN a.pick_order = b.pick_order THEN a.match_id END) AS ally_match_total,
        count(DISTINCT CASE WHEN a.pick_order = b.pick_order AND a.result = 'win' THEN a.match_id END) AS ally_win_total,
        count(DISTINCT CASE WHEN a.pick_order <> b.pick_order THEN a.match_id END) AS enemy_match_total,
        count(DISTINCT CASE WHEN a.pick_order <> b.pick_order AND a.result = 'win' THEN a.match_id END) AS enemy_win_total
    FROM t1 a JOIN t1 b ON a.namespace = b.namespace AND a.match_id = b.match_id AND a.pokemon <> b.pokemon
    GROUP BY ALL
)
SELECT namespace, pokemon, CAST(rank AS INTEGER) AS rank, pokemon2, losses, enemy_match_total FROM (
    SELECT *, enemy_match_total - enemy_win_total AS losses,
        row_number() OVER (PARTITION BY namespace, pokemon ORDER BY enemy_match_total - enemy_win_total DESC,
                           enemy_match_total DESC, pokemon2) AS rank
    FROM pr WHERE enemy_match_total - enemy_win_total > 0) WHERE rank <= 5

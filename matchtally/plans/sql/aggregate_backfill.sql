-- All three daily aggregates for every day from the first to the last date of the processed table.
WITH bounds AS (SELECT min(CAST(time AS DATE)) AS lo, max(CAST(time AS DATE)) AS hi FROM processed_records),
r AS (
    SELECT p.*, unnest(CASE WHEN p.time = date_trunc('day', p.time) THEN [CAST(p.time AS DATE), CAST(p.time AS DATE) - 1]
                            ELSE [CAST(p.time AS DATE)] END) AS day
    FROM processed_records p
), w AS (SELECT r.* FROM r, bounds WHERE r.day BETWEEN bounds.lo AND bounds.hi),
u AS (SELECT * FROM w WHERE measure_name = 'user_result'),
m AS (SELECT * FROM w WHERE measure_name = 'match_result'),
tot AS (SELECT namespace, day, count(DISTINCT match_id) AS match_total FROM m GROUP BY ALL),
b AS (
    SELECT b.namespace, b.day, b.match_id, b.pick_order, b.banned_pokemon, b.pick_order = m.winner AS won
    FROM w b JOIN m ON b.namespace = m.namespace AND b.day = m.day AND b.match_id = m.match_id AND b.time = m.time
    WHERE b.measure_name = 'ban_result' AND b.banned_pokemon IS NOT NULL
), pk AS (
    SELECT namespace, day, pokemon,
        count(DISTINCT CASE WHEN pokemon IS NOT NULL AND pick_order = 'first' THEN match_id END) AS first_picked,
        count(DISTINCT CASE WHEN pokemon IS NOT NULL AND pick_order = 'first' AND result = 'win' THEN match_id END) AS first_picked_win,
        count(DISTINCT CASE WHEN pokemon IS NOT NULL AND pick_order = 'second' THEN match_id END) AS second_picked,
        count(DISTINCT CASE WHEN pokemon IS NOT NULL AND pick_order = 'second' AND result = 'win' THEN match_id END) AS second_picked_win
    FROM u GROUP BY ALL
), bn AS (
    SELECT namespace, day, banned_pokemon AS pokemon,
        count(DISTINCT CASE WHEN pick_order = 'first' THEN match_id END) AS first_banned,
        count(DISTINCT CASE WHEN pick_order = 'first' AND won THEN match_id END) AS first_banned_win,
        count(DISTINCT CASE WHEN pick_order = 'second' THEN match_id END) AS second_banned,
        count(DISTINCT CASE WHEN pick_order = 'second' AND won THEN match_id END) AS second_banned_win,
        count(DISTINCT match_id) AS banned
    FROM b GROUP BY ALL
), mv AS (
    SELECT namespace, day, pokemon, move1, move2,
        count(DISTINCT CASE WHEN pokemon IS NOT NULL AND move1 IS NOT NULL AND move2 IS NOT NULL AND pick_order = 'first' THEN match_id END) AS first_picked,
        count(DISTINCT CASE WHEN pokemon IS NOT NULL AND move1 IS NOT NULL AND move2 IS NOT NULL AND pick_order = 'first' AND result = 'win' THEN match_id END) AS first_picked_win,
        count(DISTINCT CASE WHEN pokemon IS NOT NULL AND move1 IS NOT NULL AND move2 IS NOT NULL AND pick_order = 'second' THEN match_id END) AS second_picked,
        count(DISTINCT CASE WHEN pokemon IS NOT NULL AND move1 IS NOT NULL AND move2 IS NOT NULL AND pick_order = 'second' AND result = 'win' THEN match_id END) AS second_picked_win
    FROM u GROUP BY ALL
), pr AS (
    SELECT a.namespace, a.day, a.pokemon, b.pokemon AS pokemon2,
        count(DISTINCT CASE WHEN a.pick_order = b.pick_order AND a.result = 'win' THEN a.match_id END) AS ally_win_total,
        count(DISTINCT CASE WHEN a.pick_order = b.pick_order THEN a.match_id END) AS ally_match_total,
        count(DISTINCT CASE WHEN a.pick_order <> b.pick_order AND a.result = 'win' THEN a.match_id END) AS enemy_win_total,
        count(DISTINCT CASE WHEN a.pick_order <> b.pick_order THEN a.match_id END) AS enemy_match_total
    FROM u a JOIN u b ON a.namespace = b.namespace AND a.day = b.day AND a.match_id = b.match_id AND a.pokemon <> b.pokemon
    GROUP BY ALL
)
SELECT pk.namespace, CAST(pk.day AS TIMESTAMPTZ) AS time, 'aggregate_by_pokemon' AS measure_name, pk.pokemon,
    NULL::VARCHAR AS pokemon2, NULL::VARCHAR AS move1, NULL::VARCHAR AS move2,
    pk.first_picked, pk.first_picked_win, pk.second_picked, pk.second_picked_win,
    CAST(coalesce(bn.first_banned, 0) AS BIGINT) AS first_banned, CAST(coalesce(bn.first_banned_win, 0) AS BIGINT) AS first_banned_win,
    CAST(coalesce(bn.second_banned, 0) AS BIGINT) AS second_banned, CAST(coalesce(bn.second_banned_win, 0) AS BIGINT) AS second_banned_win,
    CAST(coalesce(bn.banned, 0) AS BIGINT) AS banned, CAST(coalesce(tot.match_total, 0) AS BIGINT) AS match_total,
    NULL::BIGINT AS ally_win_total, NULL::BIGINT AS ally_match_total, NULL::BIGINT AS enemy_win_total, NULL::BIGINT AS enemy_match_total
FROM pk LEFT JOIN bn ON pk.namespace = bn.namespace AND pk.day = bn.day AND pk.pokemon = bn.pokemon
LEFT JOIN tot ON pk.namespace = tot.namespace AND pk.day = tot.day
UNION ALL
SELECT mv.namespace, CAST(mv.day AS TIMESTAMPTZ), 'aggregate_by_pokemon_move', mv.pokemon, NULL, mv.move1, mv.move2,
    mv.first_picked, mv.first_picked_win, mv.second_picked, mv.second_picked_win, NULL, NULL, NULL, NULL, NULL,
    CAST(coalesce(tot.match_total, 0) AS BIGINT), NULL, NULL, NULL, NULL
FROM mv LEFT JOIN tot ON mv.namespace = tot.namespace AND mv.day = tot.day
UNION ALL
SELECT pr.namespace, CAST(pr.day AS TIMESTAMPTZ), 'aggregate_by_pokemon_combination', pr.pokemon, pr.pokemon2, NULL, NULL,
    NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    pr.ally_win_total, pr.ally_match_total, pr.enemy_win_total, pr.enemy_match_total
FROM pr WHERE pr.ally_match_total > 0 OR pr.enemy_match_total > 0

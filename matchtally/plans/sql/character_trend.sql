-- Character counters for every day: a row at midnight belongs to two daily windows.
WITH r AS (
    SELECT *, unnest(CASE WHEN time = date_trunc('day', time) THEN [CAST(time AS DATE), CAST(time AS DATE) - 1]
                          ELSE [CAST(time AS DATE)] END) AS day
    FROM processed_records
), u AS (SELECT * FROM r WHERE measure_name = 'user_result'),
m AS (SELECT * FROM r WHERE measure_name = 'match_result'),
b AS (
    SELECT b.namespace, b.day, b.match_id, b.pick_order, b.banned_pokemon, b.pick_order = m.winner AS won
    FROM r b JOIN m ON b.namespace = m.namespace AND b.day = m.day AND b.match_id = m.match_id AND b.time = m.time
    WHERE b.measure_name = 'ban_result' AND b.banned_pokemon IS NOT NULL
), pk AS (
    SELECT namespace, day, pokemon,
        count(DISTINCT CASE WHEN pick_order = 'first' AND pokemon IS NOT NULL THEN match_id END) AS first_picked,
        count(DISTINCT CASE WHEN pick_order = 'second' AND pokemon IS NOT NULL THEN match_id END) AS second_picked,
        count(DISTINCT CASE WHEN result = 'win' AND pokemon IS NOT NULL THEN match_id END) AS wins_any
    FROM u GROUP BY ALL
), bn AS (SELECT namespace, day, banned_pokemon AS pokemon, count(DISTINCT match_id) AS banned FROM b GROUP BY ALL),
cs AS (
    SELECT pk.namespace, pk.day, pk.pokemon, pk.first_picked, pk.second_picked, coalesce(bn.banned, 0) AS banned
    FROM pk LEFT JOIN bn ON pk.namespace = bn.namespace AND pk.day = bn.day AND pk.pokemon = bn.pokemon
)
SELECT a.namespace, a.pokemon, a.day, a.first_picked + a.second_picked AS picks,
    coalesce(p.first_picked + p.second_picked, 0) AS prev_picks,
    a.first_picked + a.second_picked - coalesce(p.first_picked + p.second_picked, 0) AS change
FROM cs a LEFT JOIN cs p ON a.namespace = p.namespace AND a.pokemon = p.pokemon AND p.day = a.day - 1

-- Rates per character for the last day with settled matches.
WITH d AS (SELECT max(CAST(time AS DATE)) AS day FROM processed_records WHERE measure_name = 'match_result'),
w AS (
    SELECT p.* FROM processed_records p, d
    WHERE p.time >= CAST(d.day AS TIMESTAMPTZ) AND p.time <= CAST(d.day AS TIMESTAMPTZ) + INTERVAL 1 DAY
), u AS (SELECT * FROM w WHERE measure_name = 'user_result'),
m AS (SELECT * FROM w WHERE measure_name = 'match_result'),
b AS (
    SELECT b.namespace, b.match_id, b.banned_pokemon FROM w b JOIN m
      ON b.namespace = m.namespace AND b.match_id = m.match_id AND b.time = m.time
    WHERE b.measure_name = 'ban_result' AND b.banned_pokemon IS NOT NULL
), pk AS (
    SELECT namespace, pokemon,
        count(DISTINCT CASE WHEN pick_order = 'first' AND pokemon IS NOT NULL THEN match_id END)
          + count(DISTINCT CASE WHEN pick_order = 'second' AND pokemon IS NOT NULL THEN match_id END) AS picks,
        count(DISTINCT CASE WHEN pick_order = 'first' AND result = 'win' AND pokemon IS NOT NULL THEN match_id END)
          + count(DISTINCT CASE WHEN pick_order = 'second' AND result = 'win' AND pokemon IS NOT NULL THEN match_id END) AS wins
    FROM u GROUP BY ALL
), bn AS (SELECT namespace, banned_pokemon AS pokemon, count(DISTINCT match_id) AS banned FROM b GROUP BY ALL),
t AS (SELECT namespace, count(DISTINCT match_id) AS total FROM m GROUP BY ALL)
SELECT pk.namespace, pk.pokemon, pk.picks, pk.wins,
    CASE WHEN pk.picks <> 0 THEN pk.wins / pk.picks END AS win_rate,
    CASE WHEN coalesce(t.total, 0) <> 0 THEN pk.picks / t.total END AS pick_rate,
    CASE WHEN coalesce(t.total, 0) <> 0 THEN coalesce(bn.banned, 0) / t.total END AS ban_rate
FROM pk LEFT JOIN bn ON pk.namespace = bn.namespace AND pk.pokemon = bn.pokemon LEFT JOIN t ON pk.namespace = t.namespace

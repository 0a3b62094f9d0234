-- Split of each character's picks over its move pairs on the last day with settled matches.
WITH d AS (SELECT max(CAST(time AS DATE)) AS day FROM processed_records WHERE measure_name = 'match_result'),
u AS (
    SELECT p.* FROM processed_records p, d WHERE p.measure_name = 'user_result'
      AND p.time >= CAST(d.day AS TIMESTAMPTZ) AND p.time <= CAST(d.day AS TIMESTAMPTZ) + INTERVAL 1 DAY
      AND p.move1 IS NOT NULL AND p.move2 IS NOT NULL AND p.pokemon IS NOT NULL
), ms AS (
    SELECT namespace, pokemon, move1, move2,
        count(DISTINCT CASE WHEN pick_order = 'first' THEN match_id END)
          + count(DISTINCT CASE WHEN pick_order = 'second' THEN match_id END) AS picks
    FROM u GROUP BY ALL
)
SELECT namespace, pokemon, move1, move2, picks, picks / sum(picks) OVER (PARTITION BY namespace, pokemon) AS share,
    CAST(row_number() OVER (PARTITION BY namespace, pokemon ORDER BY picks DESC, move1, move2) AS INTEGER) AS rank
FROM ms WHERE picks > 0

-- Matches per character and mirror matches on the last day with settled matches.
WITH d AS (SELECT max(CAST(time AS DATE)) AS day FROM processed_records WHERE measure_name = 'match_result'),
u AS (
    SELECT p.* FROM processed_records p, d WHERE p.measure_name = 'user_result' AND p.pokemon IS NOT NULL
      AND p.time >= CAST(d.day AS TIMESTAMPTZ) AND p.time <= CAST(d.day AS TIMESTAMPTZ) + INTERVAL 1 DAY
), pm AS (
    SELECT namespace, pokemon, match_id, bool_or(pick_order = 'first') AND bool_or(pick_order = 'second') AS mirror
    FROM u GROUP BY ALL
)
SELECT namespace, pokemon, count(*) AS picked_matches, count(*) FILTER (WHERE mirror) AS mirror_matches FROM pm GROUP BY ALL

-- One row per match with a verdict and both sides' characters.
WITH m AS (
    SELECT namespace, match_id, time AS match_time, winner FROM (
        SELECT *, row_number() OVER (PARTITION BY namespace, match_id ORDER BY time, winner) AS rn
        FROM processed_records WHERE measure_name = 'match_result') WHERE rn = 1
), u AS (
    SELECT namespace, match_id,
        list_sort(list_distinct(list(pokemon) FILTER (WHERE pick_order = 'first' AND pokemon IS NOT NULL))) AS first_side,
        list_sort(list_distinct(list(pokemon) FILTER (WHERE pick_order = 'second' AND pokemon IS NOT NULL))) AS second_side,
        count(*) AS reports
    FROM processed_records WHERE measure_name = 'user_result' GROUP BY ALL
)
SELECT m.namespace, m.match_id, m.match_time, CAST(m.match_time AS DATE) AS day, m.winner,
    coalesce(u.first_side, []) AS first_side, coalesce(u.second_side, []) AS second_side,
    CAST(coalesce(u.reports, 0) AS BIGINT) AS reports
FROM m LEFT JOIN u USING (namespace, match_id)

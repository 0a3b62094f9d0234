-- First-side win share per namespace and day; midnight rows count in two days.
WITH r AS (
    SELECT *, unnest(CASE WHEN time = date_trunc('day', time) THEN [CAST(time AS DATE), CAST(time AS DATE) - 1]
                          ELSE [CAST(time AS DATE)] END) AS day
    FROM processed_records WHERE measure_name = 'match_result'
)
SELECT namespace, day, count(DISTINCT match_id) AS matches,
    count(DISTINCT CASE WHEN winner = 'first' THEN match_id END) AS first_wins,
    count(DISTINCT CASE WHEN winner = 'first' THEN match_id END) / count(DISTINCT match_id) AS first_win_share
FROM r GROUP BY ALL

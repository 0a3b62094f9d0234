-- Longest win and loss runs per player, and the signed final run.
WITH pm AS (
    SELECT namespace, user_id, match_id, min(time) AS time, coalesce(bool_or(result = 'win'), false) AS won
    FROM processed_records WHERE measure_name = 'user_result' GROUP BY ALL
), o AS (
    SELECT *, row_number() OVER (PARTITION BY namespace, user_id ORDER BY time, match_id)
            - row_number() OVER (PARTITION BY namespace, user_id, won ORDER BY time, match_id) AS grp,
        row_number() OVER (PARTITION BY namespace, user_id ORDER BY time, match_id) AS seq
    FROM pm
), runs AS (SELECT namespace, user_id, won, grp, count(*) AS len, max(seq) AS last_seq FROM o GROUP BY ALL)
SELECT namespace, user_id, CAST(sum(len) AS BIGINT) AS matches,
    CAST(coalesce(max(len) FILTER (WHERE won), 0) AS BIGINT) AS longest_win_streak,
    CAST(coalesce(max(len) FILTER (WHERE NOT won), 0) AS BIGINT) AS longest_loss_streak,
    CAST(arg_max(CASE WHEN won THEN len ELSE -len END, last_seq) AS BIGINT) AS last_streak
FROM runs GROUP BY ALL

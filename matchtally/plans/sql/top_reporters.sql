-- Twenty players with most reports per namespace.
WITH c AS (
    SELECT namespace, user_id, count(*) AS reports, count(DISTINCT match_id) AS matches
    FROM origin_reports GROUP BY namespace, user_id
)
SELECT namespace, CAST(rank AS INTEGER) AS rank, user_id, reports, matches FROM (
    SELECT *, row_number() OVER (PARTITION BY namespace ORDER BY reports DESC, user_id) AS rank FROM c
) WHERE rank <= 20

-- Players who claimed more than one winner for a match.
SELECT namespace, match_id, user_id, list_sort(list_distinct(list(winner))) AS claims, count(*) AS reports
FROM origin_reports GROUP BY ALL HAVING count(DISTINCT winner) > 1

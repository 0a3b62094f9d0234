-- Matches stored with several match times.
SELECT namespace, match_id, list_sort(list_distinct(list(time))) AS times, min(time) AS first_time, max(time) AS last_time,
    count(DISTINCT CAST(time AS DATE)) AS days, list_sort(list_distinct(list(winner))) AS winners
FROM processed_records WHERE measure_name = 'match_result' GROUP BY ALL HAVING count(DISTINCT time) > 1

-- Every half-hourly run replayed: one row per report and run that sees it.
WITH seen AS (
  SELECT namespace, match_id, winner, epoch_us(time) AS played,
         unnest(range((epoch_us(received_at) + 1799999999) // 1800000000, (epoch_us(time) + 1800000000) // 1800000000 + 1)) * 1800000000 AS run
  FROM origin_reports WHERE namespace IN ('default', 'default_free')
), claims AS (
  SELECT namespace, match_id, run, winner, count(*) AS reports FROM seen WHERE played > run - 1800000000 GROUP BY ALL HAVING count(*) >= 5
), verdicts AS (
  SELECT * FROM claims
  QUALIFY row_number() OVER (PARTITION BY namespace, match_id, run ORDER BY reports DESC, list_position(['first', 'second', 'invalid'], winner)) = 1
), settled AS (
  SELECT namespace, match_id, arg_min(winner, run) AS winner, min(run) AS run FROM verdicts WHERE winner <> 'invalid' GROUP BY ALL
), arrivals AS (
  SELECT namespace, match_id, min(received_at) AS first_report_at FROM origin_reports GROUP BY ALL
)
SELECT namespace, match_id, winner, first_report_at, make_timestamp(run) AS settled_at, (run - epoch_us(first_report_at)) // 1000 AS delay_ms
FROM settled JOIN arrivals USING (namespace, match_id)

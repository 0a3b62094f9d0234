-- Origin rows inside the 90-day retention period, counted back from the latest arrival.
WITH d AS (SELECT max(received_at) AS t FROM origin_reports)
SELECT o.* FROM origin_reports o, d WHERE o.time >= d.t - INTERVAL 90 DAY

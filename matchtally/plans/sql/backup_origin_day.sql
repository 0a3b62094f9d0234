-- Origin rows of the day before the latest arrival.
WITH d AS (SELECT CAST(CAST(max(CAST(received_at AS DATE)) - 1 AS TIMESTAMP) AS TIMESTAMPTZ) AS t FROM origin_reports)
SELECT o.* FROM origin_reports o, d WHERE o.time >= d.t AND o.time < d.t + INTERVAL 1 DAY

-- Namespaces with an aggregate row at the latest stored aggregate day.
WITH d AS (SELECT CAST(max(CAST(time AS DATE)) AS TIMESTAMPTZ) AS t FROM aggregate_records)
SELECT DISTINCT namespace FROM aggregate_records, d WHERE time = d.t

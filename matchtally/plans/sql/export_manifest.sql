-- Files of the latest aggregate day's export and their data line counts.
WITH d AS (SELECT CAST(max(CAST(time AS DATE)) AS TIMESTAMPTZ) AS t FROM aggregate_records),
a AS (SELECT DISTINCT namespace FROM aggregate_records, d WHERE time = d.t),
k AS (SELECT unnest(['aggregate_by_pokemon', 'aggregate_by_pokemon_move', 'aggregate_by_pokemon_combination']) AS spec_name),
c AS (SELECT namespace, measure_name AS spec_name, count(*) AS n FROM aggregate_records, d WHERE time = d.t GROUP BY ALL)
SELECT a.namespace, k.spec_name, a.namespace || '/' || k.spec_name || '/' || strftime((SELECT t FROM d), '%Y-%m-%d') || '.csv' AS path,
    CAST(coalesce(c.n, 0) AS BIGINT) AS data_lines
FROM a CROSS JOIN k LEFT JOIN c ON a.namespace = c.namespace AND k.spec_name = c.spec_name

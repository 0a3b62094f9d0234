-- Names typed in several spellings that differ only in case or outer white space.
WITH v AS (
    SELECT 'pokemon' AS field, pokemon AS raw FROM origin_reports WHERE pokemon IS NOT NULL
    UNION ALL SELECT 'namespace', namespace FROM origin_reports WHERE namespace IS NOT NULL
)
SELECT field, lower(trim(raw)) AS normalized, list_sort(list_distinct(list(raw))) AS variants, count(*) AS rows
FROM v GROUP BY ALL HAVING count(DISTINCT raw) >= 2

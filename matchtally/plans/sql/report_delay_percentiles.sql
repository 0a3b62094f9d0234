-- Exact delay percentiles per namespace (lower quantile: smallest value with at least q of rows at or below).
WITH x AS (SELECT namespace, epoch_ms(received_at) - epoch_ms(time) AS d FROM origin_reports)
SELECT namespace, count(*) AS reports, CAST(quantile_disc(d, 0.5) AS BIGINT) AS p50_ms,
    CAST(quantile_disc(d, 0.9) AS BIGINT) AS p90_ms, CAST(quantile_disc(d, 0.99) AS BIGINT) AS p99_ms,
    max(d) AS max_delay_ms
FROM x GROUP BY ALL

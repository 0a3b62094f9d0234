-- Every run replayed under every setting; the last one that settles a match counts.
WITH reports AS (
  SELECT namespace, match_id, winner, epoch_us(time) AS played, epoch_us(received_at) AS arrived
  FROM origin_reports WHERE namespace IN ('default', 'default_free')
), lookbacks AS (SELECT unnest([30, 60, 120, 1440]) AS lookback_minutes
), quorums AS (SELECT unnest([3, 4, 5, 6, 7]) AS quorum
), seen AS (
  SELECT *, unnest(range((arrived + 1799999999) // 1800000000, (played + lookback_minutes * 60000000::BIGINT) // 1800000000 + 1)) * 1800000000 AS run
  FROM reports, lookbacks
), claims AS (
  SELECT namespace, match_id, lookback_minutes, run, winner, count(*) AS n FROM seen WHERE played > run - lookback_minutes * 60000000::BIGINT GROUP BY ALL
), verdicts AS (
  SELECT * FROM claims JOIN quorums ON n >= quorum
  QUALIFY row_number() OVER (PARTITION BY namespace, match_id, lookback_minutes, run, quorum ORDER BY n DESC, list_position(['first', 'second', 'invalid'], winner)) = 1
), scheduled AS (
  SELECT namespace, match_id, lookback_minutes, quorum, arg_max(winner, run) AS got FROM verdicts WHERE winner <> 'invalid' GROUP BY ALL
), whole AS (
  SELECT namespace, match_id, quorum, winner AS verdict
  FROM (SELECT namespace, match_id, winner, count(*) AS n FROM reports GROUP BY ALL) JOIN quorums ON n >= quorum
  QUALIFY row_number() OVER (PARTITION BY namespace, match_id, quorum ORDER BY n DESC, list_position(['first', 'second', 'invalid'], winner)) = 1
)
SELECT namespace, lookback_minutes, quorum, count(got) AS settled,
       count(*) FILTER (got IS NULL AND verdict IN ('first', 'second')) AS missed,
       count(*) FILTER (got IS NOT NULL AND got IS DISTINCT FROM verdict) AS overturned
FROM (SELECT DISTINCT namespace, match_id FROM reports) CROSS JOIN lookbacks CROSS JOIN quorums
LEFT JOIN scheduled USING (namespace, match_id, lookback_minutes, quorum)
LEFT JOIN whole USING (namespace, match_id, quorum)
GROUP BY ALL

-- Deliveries, delays and silences per source, host and hour.
WITH received AS (
  SELECT 'web_access' AS source, agent, shipped_at, topic, value FROM web_access
  UNION ALL
  SELECT 'db_log', agent, shipped_at, topic, value FROM db_log
), waits AS (
  SELECT source, agent, date_trunc('hour', shipped_at) AS hour,
         epoch_us(shipped_at) - LAG(epoch_us(shipped_at)) OVER (PARTITION BY source, agent ORDER BY shipped_at) AS wait
  FROM received
), lines AS (
  SELECT source, agent, shipped_at, topic,
         CASE WHEN source = 'web_access' AND regexp_matches(value, '^\s*\{')
              THEN CASE WHEN json_valid(value) THEN json_extract_string(value, '$.message') END
              ELSE value END AS line
  FROM received
), accepted AS (
  SELECT source, agent, shipped_at,
         try_strptime(regexp_extract(line, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\S+) ([^"]+)" (\d{3}) (\d+) "([^"]*)" "([^"]+)"', 2), '%d/%b/%Y:%H:%M:%S %z') AS ts
  FROM lines WHERE source = 'web_access' AND topic = 'nginx-logs' AND regexp_matches(line, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\S+) ([^"]+)" (\d{3}) (\d+) "([^"]*)" "([^"]+)"')
  UNION ALL
  SELECT source, agent, shipped_at,
         try_strptime(regexp_extract(line, '(\S+T\S+Z)\s+([0-9]+)\s+(\S+)\s+(.*)', 1), '%Y-%m-%dT%H:%M:%S.%fZ')
  FROM lines WHERE source = 'db_log' AND topic = 'mysql-logs'
    AND regexp_extract(line, '(\S+T\S+Z)\s+([0-9]+)\s+(\S+)\s+(.*)', 3) = 'Query'
), delays AS (
  SELECT source, agent, date_trunc('hour', shipped_at) AS hour, COUNT(*) AS accepted,
         quantile_disc(epoch_us(shipped_at) - epoch_us(ts), 0.95) AS delay
  FROM accepted GROUP BY ALL
), arrivals AS (
  SELECT source, agent, hour, COUNT(*) AS received, MAX(wait) / 1e6 AS silence FROM waits GROUP BY ALL
)
SELECT source, agent, hour, received, COALESCE(accepted, 0) AS accepted, delay / 1e6 AS delay_p95, silence
FROM arrivals LEFT JOIN delays USING (source, agent, hour)

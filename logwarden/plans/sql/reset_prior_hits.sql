-- Per-(client, URL) counters that clear at every operator reset.
WITH p AS (
  SELECT event_id, received_at, substr(message, 11) AS payload FROM tagged_events WHERE starts_with(message, 'nginx_log|')
), parts AS (
  SELECT event_id, received_at,
         CASE WHEN contains(payload, '|') THEN string_split(payload, '|') ELSE string_split(payload, ' ') END AS a
  FROM p
), e AS (
  SELECT event_id, a[1] AS ip, a[3] AS url,
         CAST((SELECT COUNT(*) FROM counter_resets r WHERE r.reset_at <= parts.received_at) AS INTEGER) AS epoch
  FROM parts WHERE len(a) >= 6
)
SELECT event_id, ip, url, epoch,
       ROW_NUMBER() OVER (PARTITION BY ip, url, epoch ORDER BY event_id) - 1 AS prior,
       ROW_NUMBER() OVER (PARTITION BY ip, url, epoch ORDER BY event_id) AS count
FROM e

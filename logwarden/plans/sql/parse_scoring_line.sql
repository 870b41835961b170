-- The web scorer's six fields and feature text.
WITH p AS (
  SELECT event_id, substr(message, 11) AS payload FROM tagged_events WHERE starts_with(message, 'nginx_log|')
), parts AS (
  SELECT event_id, CASE WHEN contains(payload, '|') THEN string_split(payload, '|') ELSE string_split(payload, ' ') END AS a
  FROM p
)
SELECT event_id, a[1] AS ip, a[2] AS method, a[3] AS url, a[4] AS status, a[5] AS size, a[6] AS referrer,
       concat_ws(' ', a[1], a[2], a[3], a[4], a[5], a[6]) AS logs
FROM parts WHERE len(a) >= 6

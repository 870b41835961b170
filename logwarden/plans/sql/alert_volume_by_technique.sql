-- Rule alerts per UTC day of arrival, line type, prediction and technique.
WITH t AS (
  SELECT event_id, received_at, message,
         CASE WHEN contains(message, '|') THEN split_part(message, '|', 1) END AS event_type,
         CASE WHEN contains(message, '|') THEN substr(message, strpos(message, '|') + 1) END AS log_entry
  FROM tagged_events
), ok AS (
  SELECT * FROM t
  WHERE event_type IN ('nginx_log', 'mysql_log', 'firewall_log') AND log_entry <> ''
), web AS (
  SELECT event_id, received_at, event_type, log_entry, string_split(log_entry, '|') AS f FROM ok
  WHERE event_type = 'nginx_log'
), web_ok AS (
  SELECT event_id, received_at, event_type, log_entry, f[1] AS ip, f[3] AS url, f[6] AS referrer,
         TRY_CAST(trim(f[4]) AS INTEGER) AS status
  FROM web
  WHERE len(f) >= 7 AND regexp_matches(trim(f[4]), '^[+-]?[0-9]+$') AND TRY_CAST(trim(f[4]) AS INTEGER) IS NOT NULL
), web_runs AS (
  SELECT *, (url = '/vulnerable_login' AND status = 200) AS hit,
         SUM(CASE WHEN url = '/vulnerable_login' AND status = 200 THEN 0 ELSE 1 END)
           OVER (PARTITION BY ip ORDER BY event_id ROWS UNBOUNDED PRECEDING) AS run
  FROM web_ok
), web_scored AS (
  SELECT event_id, received_at, event_type, log_entry,
         CAST(CASE WHEN hit THEN SUM(CASE WHEN hit THEN 1 ELSE 0 END)
                OVER (PARTITION BY ip, run ORDER BY event_id ROWS UNBOUNDED PRECEDING) ELSE 0 END AS BIGINT) AS count,
         status, referrer, url
  FROM web_runs
), web_named AS (
  SELECT event_id, received_at, event_type, log_entry, count,
         CASE WHEN count >= 10 THEN 'brute force'
              WHEN status IN (500, 403, 404, 405) THEN 'suspicious status'
              WHEN referrer = '-' AND contains(url, '/profile') THEN 'bypass'
              ELSE 'normal' END AS prediction
  FROM web_scored
), fw AS (
  SELECT event_id, received_at, event_type, log_entry,
         json_extract_string(log_entry, '$.src_ip') AS src_ip, json_extract_string(log_entry, '$.type') AS ptype
  FROM ok
  WHERE event_type = 'firewall_log' AND starts_with(ltrim(log_entry), '{') AND json_valid(log_entry)
    AND json_extract_string(log_entry, '$.src_ip') IS NOT NULL
), fw_counted AS (
  SELECT a.event_id, a.received_at, a.event_type, a.log_entry, COUNT(b.event_id) AS count
  FROM fw a LEFT JOIN fw b
    ON b.src_ip = a.src_ip AND b.ptype = 'request' AND b.received_at >= a.received_at - INTERVAL 60 SECOND
   AND b.received_at <= a.received_at AND b.event_id <= a.event_id
  GROUP BY a.event_id, a.received_at, a.event_type, a.log_entry
), fw_named AS (
  SELECT *, CASE WHEN count >= 100 THEN 'Denial of Service' ELSE 'normal' END AS prediction FROM fw_counted
), db AS (
  SELECT event_id, received_at, event_type, log_entry, CAST(NULL AS BIGINT) AS count, CAST(NULL AS VARCHAR) AS prediction
  FROM ok WHERE event_type = 'mysql_log'
), alerts AS (
  SELECT * FROM web_named UNION ALL SELECT * FROM fw_named UNION ALL SELECT * FROM db
)
SELECT CAST(x.received_at AS DATE) AS day, x.event_type, x.prediction,
       CASE WHEN a.prediction IS NOT NULL THEN a.technique_id
            WHEN x.prediction IN ('Normal', 'normal') THEN NULL ELSE 'Unknown' END AS mitre_id,
       COUNT(*) AS n
FROM alerts x LEFT JOIN attack_map a ON a.prediction = x.prediction
GROUP BY ALL

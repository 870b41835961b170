-- Served labelling scheme: failed-login streak per client, then labels.
WITH ev AS (
WITH lines AS (
  SELECT record_id,
         CASE WHEN regexp_matches(value, '^\s*\{')
              THEN CASE WHEN json_valid(value) THEN json_extract_string(value, '$.message') END
              ELSE value END AS line
  FROM web_access
), m AS (
  SELECT record_id,
         regexp_extract(line, '^([0-9.]+) - - \[([^\]]+)\] "([A-Z]+) ([^ ]+) HTTP/([^"]+)" ([0-9]{3}) ([0-9]+) "([^"]*)" "([^"]+)"',
                        ['ip', 't', 'method', 'url', 'v', 'status', 'size', 'referrer', 'agent']) AS g
  FROM lines
  WHERE regexp_matches(line, '^([0-9.]+) - - \[([^\]]+)\] "([A-Z]+) ([^ ]+) HTTP/([^"]+)" ([0-9]{3}) ([0-9]+) "([^"]*)" "([^"]+)"')
)
SELECT record_id, g.ip AS ip, try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS ts, g.method AS method, g.url AS url,
       CAST(g.status AS INTEGER) AS status, TRY_CAST(g.size AS BIGINT) AS size, g.referrer AS referrer,
       g.agent AS user_agent
FROM m
WHERE try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL AND TRY_CAST(g.size AS BIGINT) IS NOT NULL

), flag AS (
  SELECT *, (url = '/vulnerable_login' AND status = 200) AS hit FROM ev
), runs AS (
  SELECT *, SUM(CASE WHEN hit THEN 0 ELSE 1 END)
              OVER (PARTITION BY ip ORDER BY ts, record_id ROWS UNBOUNDED PRECEDING) AS run
  FROM flag
), streak AS (
  SELECT *, CASE WHEN hit THEN SUM(CASE WHEN hit THEN 1 ELSE 0 END)
              OVER (PARTITION BY ip, run ORDER BY ts, record_id ROWS UNBOUNDED PRECEDING) ELSE 0 END AS cnt
  FROM runs
)
SELECT record_id, ip,
       concat_ws(' ', ip, method, url, CAST(status AS VARCHAR), CAST(size AS VARCHAR), referrer) AS logs,
       CAST(cnt AS BIGINT) AS count,
       CASE WHEN cnt >= 10 THEN 3
            WHEN status IN (500, 403, 404, 405) THEN 1
            WHEN referrer = '-' AND contains(url, '/profile') THEN 2
            ELSE 0 END AS label
FROM streak

-- Arrival-order watermark (newest earlier event time minus 60 s) and late flag.
WITH ev AS (
WITH lines AS (
  SELECT record_id, shipped_at,
         CASE WHEN regexp_matches(value, '^\s*\{')
              THEN CASE WHEN json_valid(value) THEN json_extract_string(value, '$.message') END
              ELSE value END AS line
  FROM web_access
), m AS (
  SELECT record_id, shipped_at,
         regexp_extract(line, '^([0-9.]+) - - \[([^\]]+)\] "([A-Z]+) ([^ ]+) HTTP/([^"]+)" ([0-9]{3}) ([0-9]+) "([^"]*)" "([^"]+)"',
                        ['ip', 't', 'method', 'url', 'v', 'status', 'size', 'referrer', 'agent']) AS g
  FROM lines
  WHERE regexp_matches(line, '^([0-9.]+) - - \[([^\]]+)\] "([A-Z]+) ([^ ]+) HTTP/([^"]+)" ([0-9]{3}) ([0-9]+) "([^"]*)" "([^"]+)"')
)
SELECT record_id, shipped_at, g.ip AS ip, try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') AS ts, g.method AS method, g.url AS url,
       CAST(g.status AS INTEGER) AS status, TRY_CAST(g.size AS BIGINT) AS size, g.referrer AS referrer,
       g.agent AS user_agent
FROM m
WHERE try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL AND TRY_CAST(g.size AS BIGINT) IS NOT NULL

), w AS (
  SELECT record_id, ts,
         MAX(ts) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 60 SECOND AS watermark
  FROM ev
)
SELECT record_id, ts, watermark, COALESCE(ts < watermark, false) AS late FROM w

-- Accounts opened after a guessed login or past the site's own pages.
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
), around AS (
  SELECT *, LAG(cnt) OVER o AS guesses, LEAD(url) OVER o AS next_url,
         MAX(CASE WHEN cnt = 1 THEN ts END) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS started
  FROM streak
  WINDOW o AS (PARTITION BY ip ORDER BY ts, record_id)
), logins AS (
  SELECT *, CASE WHEN url = '/vulnerable_login'
                 THEN CASE WHEN status = 302 AND guesses >= 10 THEN 1 ELSE 0 END END AS guessed
  FROM around
), views AS (
  SELECT *, LAST_VALUE(guessed IGNORE NULLS) OVER (PARTITION BY ip ORDER BY ts, record_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_login
  FROM logins
), ways AS (
  SELECT *, regexp_extract(url, '^/profile\?user_id=([0-9]+)', 1) AS account,
         CASE WHEN last_login = 1 THEN 'brute force' WHEN referrer = '-' THEN 'bypass' END AS way
  FROM views
  WHERE status = 200 AND regexp_matches(url, '^/profile\?user_id=[0-9]')
)
SELECT account, ip, way, COUNT(*) AS views, MIN(ts) AS first_seen, MAX(ts) AS last_seen
FROM ways WHERE way IS NOT NULL
GROUP BY account, ip, way

-- Executed statements with allow-list flag and scorer route.
WITH m AS (
  SELECT record_id,
         regexp_extract(value, '(\S+T\S+Z)\s+([0-9]+)\s+(\S+)\s+(.*)', ['ts', 'thread', 'command', 'arg']) AS g
  FROM db_log
  WHERE topic = 'mysql-logs' AND regexp_matches(value, '(\S+T\S+Z)\s+([0-9]+)\s+(\S+)\s+(.*)')
), s AS (
  SELECT record_id, regexp_replace(g.arg, '^[\s\x1c-\x1f\x85\xa0]+|[\s\x1c-\x1f\x85\xa0]+$', '', 'g') AS statement
  FROM m WHERE g.command = 'Query'
)
SELECT record_id, statement,
       regexp_full_match(statement, 'SELECT \* FROM users WHERE id\s*=\s*[0-9]+') AS allowed,
       CASE WHEN regexp_full_match(statement, 'SELECT \* FROM users WHERE id\s*=\s*[0-9]+') THEN 'Allowlist'
            WHEN contains(statement, '<') THEN 'XSS'
            WHEN contains(statement, 'SELECT') OR contains(statement, 'INSERT') THEN 'SQLi'
            ELSE 'Unknown' END AS route
FROM s
WHERE statement <> ''

-- Executed statements of the database topic.
WITH m AS (
  SELECT record_id, regexp_extract(value, '(\S+T\S+Z)\s+([0-9]+)\s+(\S+)\s+(.*)', ['ts', 'thread', 'command', 'arg']) AS g
  FROM db_log
  WHERE topic = 'mysql-logs' AND regexp_matches(value, '(\S+T\S+Z)\s+([0-9]+)\s+(\S+)\s+(.*)')
)
SELECT record_id, try_strptime(g.ts, '%Y-%m-%dT%H:%M:%S.%fZ') AS ts, TRY_CAST(g.thread AS BIGINT) AS thread_id,
       g.arg AS sql_query
FROM m WHERE g.command = 'Query'

-- Comma-separated fragments of executed statements, stripped, empties dropped.
WITH m AS (
  SELECT record_id, regexp_extract(value, '(\S+T\S+Z)\s+([0-9]+)\s+(\S+)\s+(.*)', ['ts', 'thread', 'command', 'arg']) AS g
  FROM db_log
  WHERE topic = 'mysql-logs' AND regexp_matches(value, '(\S+T\S+Z)\s+([0-9]+)\s+(\S+)\s+(.*)')
), pieces AS (
  SELECT record_id,
         list_filter(list_transform(string_split(g.arg, ','),
                                    lambda x: regexp_replace(x, '^[\s\x1c-\x1f\x85\xa0]+|[\s\x1c-\x1f\x85\xa0]+$', '', 'g')),
                     lambda x: x <> '') AS kept
  FROM m WHERE g.command = 'Query'
)
SELECT record_id, CAST(pos - 1 AS INTEGER) AS pos, kept[pos] AS fragment
FROM pieces, range(1, len(kept) + 1) AS r(pos)

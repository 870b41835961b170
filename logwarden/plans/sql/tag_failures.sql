-- Tagged lines that cannot be stored, with the first reason that applies.
WITH t AS (
  SELECT event_id, message,
         CASE WHEN contains(message, '|') THEN split_part(message, '|', 1) END AS tag,
         CASE WHEN contains(message, '|') THEN substr(message, strpos(message, '|') + 1) END AS entry
  FROM tagged_events
), w AS (
  SELECT *, CASE WHEN tag = 'nginx_log' THEN string_split(entry, '|') END AS f FROM t
), r AS (
  SELECT event_id, message,
         CASE WHEN tag IS NULL THEN 'no_tag'
              WHEN tag NOT IN ('nginx_log', 'mysql_log', 'firewall_log') THEN 'unknown_tag'
              WHEN entry = '' THEN 'empty_entry'
              WHEN tag = 'nginx_log' AND (len(f) < 7 OR NOT regexp_matches(trim(f[4]), '^[+-]?[0-9]+$')
                                          OR TRY_CAST(trim(f[4]) AS INTEGER) IS NULL) THEN 'missing_parsed_data'
              WHEN tag = 'firewall_log' AND (NOT starts_with(ltrim(entry), '{') OR NOT json_valid(entry)
                                             OR json_extract_string(entry, '$.src_ip') IS NULL) THEN 'json_parse_error'
         END AS reason
  FROM w
)
SELECT event_id, message, reason FROM r WHERE reason IS NOT NULL

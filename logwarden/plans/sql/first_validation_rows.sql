-- The earliest ten validation packets with trailing count and rule label.
WITH arr AS (
  SELECT line_id, file_name,
         CASE WHEN starts_with(trim(payload), '[') THEN trim(payload)
              WHEN starts_with(trim(payload), '{') THEN '[' || trim(payload) || ']' END AS a
  FROM icmp_json WHERE json_valid(payload)
), objs AS (
  SELECT line_id, file_name, a, unnest(range(CAST(json_array_length(a::JSON) AS BIGINT))) AS pos
  FROM arr WHERE a IS NOT NULL
), o AS (
  SELECT line_id, file_name, pos, json_extract(a::JSON, '$[' || pos || ']') AS j FROM objs
), packets AS (
  SELECT line_id, CAST(pos AS INTEGER) AS pos, file_name,
         COALESCE(json_extract_string(j, '$.src_ip'), json_extract_string(j, '$.src_host')) AS src_ip,
         json_extract_string(j, '$.type') AS type,
         TRY_CAST(json_extract(j, '$.label') AS INTEGER) AS label,
         TRY_CAST(regexp_extract(file_name, 'icmp-([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' '
                  || json_extract_string(j, '$.timestamp') AS TIMESTAMP) AS ts
  FROM o
), v AS (
  SELECT * FROM packets
  WHERE starts_with(file_name, 'validation/') AND type = 'request' AND ts IS NOT NULL AND src_ip IS NOT NULL
), counted AS (
  SELECT a.line_id, a.pos, a.ts, a.src_ip, a.label, COUNT(*) AS count
  FROM v a JOIN v b
    ON b.src_ip = a.src_ip AND b.ts >= a.ts - INTERVAL 60 SECOND
   AND (b.ts < a.ts OR (b.ts = a.ts AND (b.line_id < a.line_id OR (b.line_id = a.line_id AND b.pos <= a.pos))))
  GROUP BY a.line_id, a.pos, a.ts, a.src_ip, a.label
)
SELECT line_id, pos, ts, src_ip, count, label, CASE WHEN count >= 100 THEN 1 ELSE 0 END AS rule_label
FROM counted ORDER BY ts, line_id, pos LIMIT 10

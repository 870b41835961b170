-- Trailing 60-second request count per packet, flood rule and technique.
WITH typed AS (
  SELECT line_id, line,
         CASE WHEN contains(line, 'echo request') THEN 'request'
              WHEN contains(line, 'echo reply') THEN 'reply' END AS type
  FROM icmp_capture
), g AS (
  SELECT line_id, type,
         CASE WHEN type = 'request'
              THEN regexp_extract(line, '([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?) IP (\S+) > (.+?): ICMP echo request, id ([0-9]+), seq ([0-9]+), length ([0-9]+)', ['tod', 'src', 'dst', 'id', 'seq', 'len'])
              ELSE regexp_extract(line, '([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?) IP (\S+) > ([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+): ICMP echo reply, id ([0-9]+), seq ([0-9]+), length ([0-9]+)', ['tod', 'src', 'dst', 'id', 'seq', 'len'])
         END AS m,
         regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?) IP ', ['d', 'tod']) AS dp
  FROM typed WHERE type IS NOT NULL
), parsed AS (
  SELECT line_id, type,
         m.tod <> '' AND (type = 'reply' OR regexp_matches(m.src, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$')) AS parse_ok,
         m, dp
  FROM g
), packets AS (
  SELECT line_id, type,
         CASE WHEN parse_ok AND dp.d <> '' AND dp.tod = m.tod THEN TRY_CAST(dp.d || ' ' || m.tod AS TIMESTAMP) END AS ts,
         CASE WHEN parse_ok THEN m.tod END AS time_of_day,
         CASE WHEN parse_ok THEN m.src END AS src_ip,
         CASE WHEN parse_ok THEN m.dst END AS dst_host,
         CASE WHEN parse_ok THEN TRY_CAST(m.id AS INTEGER) END AS id,
         CASE WHEN parse_ok THEN TRY_CAST(m.seq AS INTEGER) END AS seq,
         CASE WHEN parse_ok THEN TRY_CAST(m.len AS INTEGER) END AS length,
         parse_ok
  FROM parsed
), p AS (
  SELECT * FROM packets WHERE parse_ok AND ts IS NOT NULL AND src_ip IS NOT NULL
), counted AS (
  SELECT a.line_id, a.ts, a.src_ip, a.type, COUNT(b.line_id) AS count
  FROM p a LEFT JOIN p b
    ON b.src_ip = a.src_ip AND b.type = 'request' AND b.ts >= a.ts - INTERVAL 60 SECOND
   AND (b.ts < a.ts OR (b.ts = a.ts AND b.line_id <= a.line_id))
  GROUP BY a.line_id, a.ts, a.src_ip, a.type
)
SELECT c.line_id, c.ts, c.src_ip, c.type, c.count,
       CASE WHEN c.count >= 100 THEN 'Denial of Service' ELSE 'normal' END AS prediction,
       a.technique_id
FROM counted c
LEFT JOIN attack_map a ON a.prediction = CASE WHEN c.count >= 100 THEN 'Denial of Service' ELSE 'normal' END

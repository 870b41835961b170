-- Per source: requests, flood-flagged packets, peak count, flood period, hosts.
-- Requests of the same source in [ts - 60 s, ts] at or before each packet,
-- by a direct self-join.
WITH typed AS (
  SELECT line_id, line,
         CASE WHEN contains(line, 'echo request') THEN 'request'
              WHEN contains(line, 'echo reply') THEN 'reply' END AS type
  FROM icmp_capture
), g AS (
  SELECT line_id, type, line,
         CASE WHEN type = 'request'
              THEN regexp_extract(line, '([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?) IP (\S+) > (.+?): ICMP echo request, id ([0-9]+), seq ([0-9]+), length ([0-9]+)', ['tod', 'src', 'dst', 'id', 'seq', 'len'])
              ELSE regexp_extract(line, '([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?) IP (\S+) > ([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+): ICMP echo reply, id ([0-9]+), seq ([0-9]+), length ([0-9]+)', ['tod', 'src', 'dst', 'id', 'seq', 'len'])
         END AS m,
         regexp_extract(line, '^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?) IP ', ['d', 'tod']) AS dp
  FROM typed WHERE type IS NOT NULL
), p AS (
  SELECT line_id, type, m.src AS src_ip, m.dst AS dst_host,
         CASE WHEN dp.d <> '' AND dp.tod = m.tod THEN TRY_CAST(dp.d || ' ' || m.tod AS TIMESTAMP) END AS ts
  FROM g
  WHERE m.tod <> '' AND (type = 'reply' OR regexp_matches(m.src, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$'))
), counted AS (
  SELECT a.line_id, a.ts, a.src_ip, a.dst_host, a.type, COUNT(b.line_id) AS count
  FROM p a LEFT JOIN p b
    ON b.src_ip = a.src_ip AND b.type = 'request' AND b.ts >= a.ts - INTERVAL 60 SECOND
   AND (b.ts < a.ts OR (b.ts = a.ts AND b.line_id <= a.line_id))
  WHERE a.ts IS NOT NULL AND a.type = 'request'
  GROUP BY a.line_id, a.ts, a.src_ip, a.dst_host, a.type
)
SELECT src_ip, COUNT(*) AS requests, COUNT(*) FILTER (WHERE count >= 100) AS flood_packets,
       MAX(count) AS max_count, MIN(ts) FILTER (WHERE count >= 100) AS first_flood,
       MAX(ts) FILTER (WHERE count >= 100) AS last_flood, COUNT(DISTINCT dst_host) AS hosts
FROM counted GROUP BY src_ip

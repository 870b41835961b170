-- Each request's source count in the minute before the newest request.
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
  SELECT line_id, type, m.src AS src_ip,
         CASE WHEN dp.d <> '' AND dp.tod = m.tod THEN TRY_CAST(dp.d || ' ' || m.tod AS TIMESTAMP) END AS ts
  FROM g
  WHERE m.tod <> '' AND (type = 'reply' OR regexp_matches(m.src, '^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$'))
), r AS (
  SELECT * FROM p WHERE type = 'request' AND ts IS NOT NULL
), newest AS (SELECT MAX(ts) AS t FROM r
), recent AS (
  SELECT src_ip, COUNT(*) AS n FROM r, newest WHERE r.ts >= newest.t - INTERVAL 60 SECOND AND r.ts <= newest.t
  GROUP BY src_ip
)
SELECT r.line_id, r.src_ip, COALESCE(recent.n, 0) AS count FROM r LEFT JOIN recent USING (src_ip)

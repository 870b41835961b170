-- Seeded 70/30 split of the cleaned payloads from the MD5 of seed and row.
WITH clean AS (
  SELECT DISTINCT query, label FROM payload_samples WHERE query IS NOT NULL AND label IS NOT NULL
)
SELECT query, label,
       CASE WHEN CAST(('0x' || substr(md5('42' || chr(1) || query || chr(1) || CAST(label AS VARCHAR)), 1, 8)) AS UBIGINT)
                 / 4294967296.0 < 0.3 THEN 'test' ELSE 'train' END AS split
FROM clean

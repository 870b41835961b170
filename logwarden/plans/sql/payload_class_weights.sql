-- Balanced class weights of the cleaned payload set.
WITH c AS (
  SELECT label, COUNT(*) AS n
  FROM (SELECT DISTINCT query, label FROM payload_samples WHERE query IS NOT NULL AND label IS NOT NULL)
  GROUP BY label
)
SELECT label, n, (SELECT SUM(n) FROM c) / ((SELECT COUNT(*) FROM c) * n) AS weight FROM c

-- Rows per class of the cleaned payload set.
SELECT label, COUNT(*) AS n
FROM (SELECT DISTINCT query, label FROM payload_samples WHERE query IS NOT NULL AND label IS NOT NULL)
GROUP BY label

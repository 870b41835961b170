-- Labelled payloads without nulls or whole-row repeats.
SELECT DISTINCT query, label FROM payload_samples WHERE query IS NOT NULL AND label IS NOT NULL

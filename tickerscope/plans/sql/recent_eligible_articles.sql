-- Distinct articles in the 30-day window to 2024-03-01, eng/deu, news/pr, not blacklisted.
WITH bl AS (
    SELECT DISTINCT regexp_replace(Source_URI, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS uri
    FROM blacklist WHERE Source_URI IS NOT NULL
)
SELECT DISTINCT article_id, date, date_time, lang, data_type, source_uri, is_duplicate
FROM articles
WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-01'
  AND lang IN ('eng', 'deu') AND data_type IN ('news', 'pr')
  AND source_uri NOT IN (SELECT uri FROM bl WHERE uri <> '')

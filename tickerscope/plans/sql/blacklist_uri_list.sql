-- The sorted distinct cleaned blacklist URIs.
WITH u AS (
    SELECT DISTINCT regexp_replace(Source_URI, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS uri
    FROM blacklist WHERE Source_URI IS NOT NULL
)
SELECT list_sort(list(uri)) AS uris, CAST(count(*) AS INTEGER) AS n_uris FROM u WHERE uri <> ''

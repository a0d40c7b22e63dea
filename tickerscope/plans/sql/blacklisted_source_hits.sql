-- Per cleaned blacklist URI: window articles of that source, and those mentioning a watched company.
WITH raw AS (
    SELECT Company_Name, unnest([Company_Name, Alternative_Company_Name_1, Alternative_Company_Name_2]) AS v
    FROM watchlist
), aliases AS (
    SELECT DISTINCT Company_Name, trim(regexp_replace(lower(v), '[^\p{L}\p{N}]+', ' ', 'g')) AS alias
    FROM raw WHERE v IS NOT NULL AND v <> 'N/A'
), bl AS (
    SELECT DISTINCT regexp_replace(Source_URI, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS uri
    FROM blacklist WHERE Source_URI IS NOT NULL
), win AS (
    SELECT DISTINCT article_id, source_uri,
        ' ' || trim(regexp_replace(lower(coalesce(title, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS t,
        ' ' || trim(regexp_replace(lower(coalesce(body, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS b
    FROM articles
    WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-01'
      AND lang IN ('eng', 'deu') AND data_type IN ('news', 'pr')
), ment AS (
    SELECT DISTINCT w.article_id, w.source_uri
    FROM win w JOIN aliases a
      ON a.alias <> '' AND (contains(w.t, ' ' || a.alias || ' ') OR contains(w.b, ' ' || a.alias || ' '))
)
SELECT bl.uri AS Source_URI,
       (SELECT count(DISTINCT article_id) FROM win WHERE win.source_uri = bl.uri) AS n_window,
       (SELECT count(DISTINCT article_id) FROM ment WHERE ment.source_uri = bl.uri) AS n_mentioning
FROM bl WHERE bl.uri <> ''

-- Per source and window day: eligible articles and those mentioning a watched company.
WITH raw AS (
    SELECT Company_Name, unnest([Company_Name, Alternative_Company_Name_1, Alternative_Company_Name_2]) AS v
    FROM watchlist
), aliases AS (
    SELECT DISTINCT Company_Name, trim(regexp_replace(lower(v), '[^\p{L}\p{N}]+', ' ', 'g')) AS alias
    FROM raw WHERE v IS NOT NULL AND v <> 'N/A'
), bl AS (
    SELECT DISTINCT regexp_replace(Source_URI, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS uri
    FROM blacklist WHERE Source_URI IS NOT NULL
), elig AS (
    SELECT DISTINCT article_id, date_time, source_uri, date,
        ' ' || trim(regexp_replace(lower(coalesce(title, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS t,
        ' ' || trim(regexp_replace(lower(coalesce(body, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS b
    FROM articles
    WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-01'
      AND lang IN ('eng', 'deu') AND data_type IN ('news', 'pr')
      AND source_uri NOT IN (SELECT uri FROM bl WHERE uri <> '')
), hits AS (
    SELECT DISTINCT e.article_id, e.source_uri, e.date
    FROM aliases a JOIN elig e
      ON a.alias <> '' AND (contains(e.t, ' ' || a.alias || ' ') OR contains(e.b, ' ' || a.alias || ' '))
), per AS (
    SELECT source_uri, date, count(DISTINCT article_id) AS n_articles FROM elig GROUP BY 1, 2
), hit AS (
    SELECT source_uri, date, count(DISTINCT article_id) AS n_mentioning FROM hits GROUP BY 1, 2
)
SELECT per.source_uri, per.date, per.n_articles, coalesce(hit.n_mentioning, 0) AS n_mentioning
FROM per LEFT JOIN hit USING (source_uri, date)

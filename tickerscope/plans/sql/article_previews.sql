-- Ranked (company, article) pairs of 2024-03-01 with a 200-character body preview.
WITH raw AS (
    SELECT Company_Name, unnest([Company_Name, Alternative_Company_Name_1, Alternative_Company_Name_2]) AS v
    FROM watchlist
), aliases AS (
    SELECT DISTINCT Company_Name, trim(regexp_replace(lower(v), '[^\p{L}\p{N}]+', ' ', 'g')) AS alias
    FROM raw WHERE v IS NOT NULL AND v <> 'N/A'
), bl AS (
    SELECT DISTINCT regexp_replace(Source_URI, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS uri
    FROM blacklist WHERE Source_URI IS NOT NULL
), arts AS (
    SELECT DISTINCT article_id, title, body, date, date_time, lang, data_type, source_uri FROM articles
), elig AS (
    SELECT article_id, date_time,
        ' ' || trim(regexp_replace(lower(coalesce(title, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS t,
        ' ' || trim(regexp_replace(lower(coalesce(body, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS b
    FROM arts
    WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-01'
      AND lang IN ('eng', 'deu') AND data_type IN ('news', 'pr')
      AND source_uri NOT IN (SELECT uri FROM bl WHERE uri <> '')
), hits AS (
    SELECT DISTINCT a.Company_Name, e.article_id, e.date_time
    FROM aliases a JOIN elig e
      ON a.alias <> '' AND (contains(e.t, ' ' || a.alias || ' ') OR contains(e.b, ' ' || a.alias || ' '))
), ranked AS (
    SELECT Company_Name, article_id,
           row_number() OVER (PARTITION BY Company_Name ORDER BY date_time DESC NULLS LAST, article_id) AS r
    FROM hits
)
SELECT r.Company_Name, r.article_id, a.title, substring(a.body, 1, 200) AS preview,
       CAST(length(a.body) AS INTEGER) AS body_chars
FROM ranked r JOIN arts a USING (article_id)
WHERE r.r <= 100

-- Articles that the search as of 2024-03-01 has and the one of the day before lacks, and the reverse.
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
    SELECT DISTINCT article_id, date, date_time, title,
        ' ' || trim(regexp_replace(lower(coalesce(title, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS t,
        ' ' || trim(regexp_replace(lower(coalesce(body, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS b
    FROM articles
    WHERE lang IN ('eng', 'deu') AND data_type IN ('news', 'pr')
      AND source_uri NOT IN (SELECT uri FROM bl WHERE uri <> '')
), hits AS (
    SELECT DISTINCT a.Company_Name, e.* EXCLUDE (t, b)
    FROM aliases a JOIN elig e
      ON a.alias <> '' AND (contains(e.t, ' ' || a.alias || ' ') OR contains(e.b, ' ' || a.alias || ' '))
), runs AS (
    SELECT * FROM (VALUES ('earlier', DATE '2024-02-29'), ('later', DATE '2024-03-01')) AS r(run, as_of)
), ranked AS (
    SELECT run, Company_Name, article_id, title, date,
           row_number() OVER (PARTITION BY run, Company_Name ORDER BY date_time DESC NULLS LAST, article_id) AS n
    FROM hits JOIN runs ON date BETWEEN as_of - 30 AND as_of
), kept AS (
    SELECT * FROM ranked WHERE n <= 100
)
SELECT Company_Name, article_id, 'added' AS change, title, date FROM kept k WHERE run = 'later'
  AND NOT EXISTS (FROM kept e WHERE e.run = 'earlier' AND e.Company_Name = k.Company_Name AND e.article_id = k.article_id)
UNION ALL
SELECT Company_Name, article_id, 'dropped', title, date FROM kept k WHERE run = 'earlier'
  AND NOT EXISTS (FROM kept e WHERE e.run = 'later' AND e.Company_Name = k.Company_Name AND e.article_id = k.article_id)

-- Pairs of watched companies mentioned by common articles of the whole corpus.
WITH raw AS (
    SELECT Company_Name, unnest([Company_Name, Alternative_Company_Name_1, Alternative_Company_Name_2]) AS v
    FROM watchlist
), aliases AS (
    SELECT DISTINCT Company_Name, trim(regexp_replace(lower(v), '[^\p{L}\p{N}]+', ' ', 'g')) AS alias
    FROM raw WHERE v IS NOT NULL AND v <> 'N/A'
), arts AS (
    SELECT DISTINCT article_id, date,
        ' ' || trim(regexp_replace(lower(coalesce(title, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS t,
        ' ' || trim(regexp_replace(lower(coalesce(body, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS b
    FROM articles
), m AS (
    SELECT DISTINCT a.Company_Name, r.article_id, r.date
    FROM aliases a JOIN arts r
      ON a.alias <> '' AND (contains(r.t, ' ' || a.alias || ' ') OR contains(r.b, ' ' || a.alias || ' '))
)
SELECT x.Company_Name AS company_a, y.Company_Name AS company_b, count(*) AS n_articles,
       max(x.date) AS last_date
FROM m x JOIN m y ON x.article_id = y.article_id AND x.Company_Name < y.Company_Name
GROUP BY 1, 2

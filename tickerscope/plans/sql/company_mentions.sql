-- Every (company, article) pair of the whole corpus with a whole-word alias mention (naive join).
WITH raw AS (
    SELECT Company_Name, unnest([Company_Name, Alternative_Company_Name_1, Alternative_Company_Name_2]) AS v
    FROM watchlist
), aliases AS (
    SELECT DISTINCT Company_Name, trim(regexp_replace(lower(v), '[^\p{L}\p{N}]+', ' ', 'g')) AS alias
    FROM raw WHERE v IS NOT NULL AND v <> 'N/A'
), arts AS (
    SELECT DISTINCT article_id,
        ' ' || trim(regexp_replace(lower(coalesce(title, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS t,
        ' ' || trim(regexp_replace(lower(coalesce(body, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS b
    FROM articles
)
SELECT a.Company_Name, r.article_id,
       bool_or(contains(r.t, ' ' || a.alias || ' ')) AS in_title,
       bool_or(contains(r.b, ' ' || a.alias || ' ')) AS in_body
FROM aliases a JOIN arts r
  ON a.alias <> '' AND (contains(r.t, ' ' || a.alias || ' ') OR contains(r.b, ' ' || a.alias || ' '))
GROUP BY a.Company_Name, r.article_id

-- Per company and language the ten words that set its articles of the last 30 days apart.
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
    SELECT DISTINCT article_id, lang,
        ' ' || trim(regexp_replace(lower(coalesce(title, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS t,
        ' ' || trim(regexp_replace(lower(coalesce(body, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS b
    FROM articles
    WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-01' AND lang IN ('eng', 'deu') AND data_type IN ('news', 'pr')
      AND source_uri NOT IN (SELECT uri FROM bl WHERE uri <> '')
), hits AS (
    SELECT DISTINCT a.Company_Name, e.article_id, e.lang
    FROM aliases a JOIN elig e
      ON a.alias <> '' AND (contains(e.t, ' ' || a.alias || ' ') OR contains(e.b, ' ' || a.alias || ' '))
), words AS (
    SELECT DISTINCT article_id, lang, unnest(string_split(t || b, ' ')) AS term FROM elig
), per_word AS (
    SELECT lang, term, count(*) AS d FROM words WHERE term <> '' GROUP BY ALL
), per_lang AS (
    SELECT lang, count(*) AS n FROM elig GROUP BY ALL
), per_company AS (
    SELECT Company_Name, lang, count(*) AS m FROM hits GROUP BY ALL
), own AS (
    SELECT DISTINCT Company_Name, unnest(string_split(alias, ' ')) AS term FROM aliases
), found AS (
    SELECT Company_Name, h.lang, term, count(*) AS n_articles
    FROM hits h JOIN words w USING (article_id)
    WHERE NOT EXISTS (FROM own o WHERE o.Company_Name = h.Company_Name AND o.term = w.term)
    GROUP BY ALL
), scored AS (
    SELECT Company_Name, lang, term, n_articles,
           round(n_articles * ln((n_articles / m) / (d / n)), 6) AS score
    FROM found JOIN per_word USING (lang, term) JOIN per_company USING (Company_Name, lang) JOIN per_lang USING (lang)
)
SELECT Company_Name, lang, term, row_number() OVER (PARTITION BY Company_Name, lang ORDER BY score DESC, term) AS term_rank,
       n_articles, score
FROM scored
QUALIFY term_rank <= 10

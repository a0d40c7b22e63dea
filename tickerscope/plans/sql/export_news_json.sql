-- The stored news snapshot of 2024-03-01 served as JSON records.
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
    SELECT DISTINCT * FROM articles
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
), snap AS (
SELECT replace(replace(replace(r.Company_Name, chr(10), ' '), ',', ''), ';', '') AS Company_Name,
       replace(replace(replace(a.title, chr(10), ' '), ',', ''), ';', '') AS Title,
       replace(replace(replace(a.lang, chr(10), ' '), ',', ''), ';', '') AS Language,
       replace(replace(replace(a.url, chr(10), ' '), ',', ''), ';', '') AS URL,
       a.date AS Date,
       strftime(a.date_time, '%H:%M:%S') AS Time,
       a.date_time AS publishedAt,
       replace(replace(replace(a.image, chr(10), ' '), ',', ''), ';', '') AS Image,
       a.sentiment AS Sentiment,
       replace(replace(replace(a.shares, chr(10), ' '), ',', ''), ';', '') AS Shares,
       a.wgt AS Article_Weight,
       replace(replace(replace(a.source_title, chr(10), ' '), ',', ''), ';', '') AS Source,
       a.source_rank AS Source_Rank,
       replace(replace(replace(a.source_country, chr(10), ' '), ',', ''), ';', '') AS Source_Location
FROM ranked r JOIN arts a USING (article_id)
WHERE r.r <= 100
)
SELECT CAST(json_object('Company_Name', Company_Name, 'Title', Title, 'Language', Language, 'URL', URL,
                        'Date', strftime(Date, '%Y-%m-%d'), 'Time', Time,
                        'publishedAt', strftime(publishedAt, '%Y-%m-%dT%H:%M:%SZ'), 'Image', Image,
                        'Sentiment', Sentiment, 'Shares', Shares, 'Article_Weight', Article_Weight,
                        'Source', Source, 'Source_Rank', Source_Rank, 'Source_Location', Source_Location)
            AS VARCHAR) AS json
FROM snap

-- Per company ticker and trading day with news: article counts and the day's return.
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
    SELECT DISTINCT article_id, date, sentiment,
        ' ' || trim(regexp_replace(lower(coalesce(title, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS t,
        ' ' || trim(regexp_replace(lower(coalesce(body, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS b
    FROM articles
    WHERE lang IN ('eng', 'deu') AND data_type IN ('news', 'pr')
      AND source_uri NOT IN (SELECT uri FROM bl WHERE uri <> '')
), hits AS (
    SELECT DISTINCT a.Company_Name, e.* EXCLUDE (t, b)
    FROM aliases a JOIN elig e
      ON a.alias <> '' AND (contains(e.t, ' ' || a.alias || ' ') OR contains(e.b, ' ' || a.alias || ' '))
), versions AS (
    SELECT *, row_number() OVER (PARTITION BY Stock_Symbol, Date ORDER BY updated_at DESC) AS v FROM bars
), series AS (
    SELECT DISTINCT s.Company_Name, s.Stock_Symbol, k.Date, abs(k.adjusted_close) AS price
    FROM symbols s JOIN versions k ON s.Stock_Symbol = k.Stock_Symbol
    WHERE s.Stock_Symbol NOT IN ('', 'N/A') AND k.v = 1 AND k.adjusted_close IS NOT NULL
), days AS (
    SELECT *, lag(Date) OVER w AS day_before, lag(price) OVER w AS price_before
    FROM series WINDOW w AS (PARTITION BY Company_Name, Stock_Symbol ORDER BY Date)
)
SELECT d.Company_Name, d.Stock_Symbol, d.Date, count(*) AS n_articles,
       count(*) FILTER (WHERE sentiment > 0 AND NOT isnan(sentiment)) AS n_positive,
       count(*) FILTER (WHERE sentiment < 0) AS n_negative,
       any_value(price) AS price,
       any_value(CASE WHEN price_before <> 0 THEN price / price_before - 1 END) AS day_return
FROM days d JOIN hits h ON h.Company_Name = d.Company_Name AND h.date > d.day_before AND h.date <= d.Date
GROUP BY d.Company_Name, d.Stock_Symbol, d.Date

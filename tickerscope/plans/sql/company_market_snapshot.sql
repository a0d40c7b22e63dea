-- Latest price and date per company ticker of the bar-based quotes, with its news count.
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY Stock_Symbol, Date ORDER BY updated_at DESC) AS vr
    FROM bars
), k AS (
    SELECT *, row_number() OVER (PARTITION BY Stock_Symbol ORDER BY Date DESC) AS bar_rank
    FROM v WHERE vr = 1
), s AS (
    SELECT DISTINCT * FROM symbols
    WHERE Stock_Symbol IS NOT NULL AND Stock_Symbol NOT IN ('', 'N/A')
), q AS (
    SELECT s.Company_Name, s.Company_ID, s.Stock_Symbol, k.Date, abs(k.adjusted_close) AS Stock_price
    FROM s JOIN k ON s.Stock_Symbol = k.Stock_Symbol
    WHERE k.bar_rank <= 100 AND k.adjusted_close IS NOT NULL AND k.volume IS NOT NULL
), raw AS (
    SELECT Company_Name, unnest([Company_Name, Alternative_Company_Name_1, Alternative_Company_Name_2]) AS v
    FROM watchlist
), aliases AS (
    SELECT DISTINCT Company_Name, trim(regexp_replace(lower(v), '[^\p{L}\p{N}]+', ' ', 'g')) AS alias
    FROM raw WHERE v IS NOT NULL AND v <> 'N/A'
), bl AS (
    SELECT DISTINCT regexp_replace(Source_URI, '^[\s\v\p{Z}\x{85}]+|[\s\v\p{Z}\x{85}]+$', '', 'g') AS uri
    FROM blacklist WHERE Source_URI IS NOT NULL
), elig AS (
    SELECT DISTINCT article_id, date_time,
        ' ' || trim(regexp_replace(lower(coalesce(title, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS t,
        ' ' || trim(regexp_replace(lower(coalesce(body, '')), '[^\p{L}\p{N}]+', ' ', 'g')) || ' ' AS b
    FROM articles
    WHERE date BETWEEN DATE '2024-01-31' AND DATE '2024-03-01'
      AND lang IN ('eng', 'deu') AND data_type IN ('news', 'pr')
      AND source_uri NOT IN (SELECT uri FROM bl WHERE uri <> '')
), hits AS (
    SELECT DISTINCT a.Company_Name, e.article_id, e.date_time
    FROM aliases a JOIN elig e
      ON a.alias <> '' AND (contains(e.t, ' ' || a.alias || ' ') OR contains(e.b, ' ' || a.alias || ' '))
), ranked AS (
    SELECT Company_Name, row_number() OVER (PARTITION BY Company_Name ORDER BY date_time DESC NULLS LAST, article_id) AS r
    FROM hits
), n AS (
    SELECT Company_Name, count(*) AS n_news FROM ranked WHERE r <= 100 GROUP BY 1
), per AS (
    SELECT Company_Name, Company_ID, Stock_Symbol, max(Date) AS last_date,
           arg_max_null(Stock_price, Date) AS last_price, count(DISTINCT Date) AS n_days
    FROM q GROUP BY 1, 2, 3
)
SELECT per.Company_Name, per.Company_ID, per.Stock_Symbol, per.last_date, per.last_price, per.n_days,
       coalesce(n.n_news, 0) AS n_news
FROM per LEFT JOIN n USING (Company_Name)

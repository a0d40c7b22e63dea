-- Daily returns and 20-day moving average per series of the quotes snapshot.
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
SELECT s.Company_Name, s.Company_ID, s.Stock_Symbol, k.Date, abs(k.adjusted_close) AS Stock_price,
       k.volume AS Volume, s.Stock_Region, s.Stock_Currency
FROM s JOIN k ON s.Stock_Symbol = k.Stock_Symbol
WHERE k.bar_rank <= 100 AND k.adjusted_close IS NOT NULL AND k.volume IS NOT NULL
)
SELECT Company_Name, Company_ID, Stock_Symbol, Stock_Region, Stock_Currency, Date, Stock_price,
       lag(Stock_price) OVER w AS prev_price,
       CASE WHEN lag(Stock_price) OVER w <> 0 THEN Stock_price / lag(Stock_price) OVER w - 1 END AS daily_return,
       avg(Stock_price) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS moving_avg
FROM q
WINDOW w AS (PARTITION BY Company_Name, Company_ID, Stock_Symbol, Stock_Region, Stock_Currency ORDER BY Date)

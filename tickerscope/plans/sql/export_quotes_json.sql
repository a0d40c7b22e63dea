-- The stored quotes snapshot as JSON records (prices at their written two-decimal value).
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
SELECT s.Company_Name, s.Company_ID, s.Stock_Symbol, k.Date,
       CAST(printf('%.2f', abs(k.adjusted_close)) AS DOUBLE) AS Stock_price,
       k.volume AS Volume, s.Stock_Region, s.Stock_Currency
FROM s JOIN k ON s.Stock_Symbol = k.Stock_Symbol
WHERE k.bar_rank <= 100 AND k.adjusted_close IS NOT NULL AND k.volume IS NOT NULL
)
SELECT CAST(json_object('Company_Name', Company_Name, 'Company_ID', Company_ID, 'Stock_Symbol', Stock_Symbol,
                        'Date', strftime(Date, '%Y-%m-%d'), 'Stock_price', Stock_price, 'Volume', Volume,
                        'Stock_Region', Stock_Region, 'Stock_Currency', Stock_Currency) AS VARCHAR) AS json
FROM q
